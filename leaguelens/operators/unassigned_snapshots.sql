WITH {{latest_periods}}, {{gameweek_table}},
first_deadline AS (SELECT min(deadline_time) AS fd FROM periods),
counts AS (
    SELECT league_id, count(*) AS rows,
           count(*) FILTER (WHERE update < fd) AS pre,
           count(*) FILTER (WHERE NOT (update < fd) AND league_entry IS NULL) AS nulls
    FROM standings_log, first_deadline
    GROUP BY league_id
),
kept AS (SELECT league_id, count(*) AS kept FROM gameweek_table GROUP BY league_id)
SELECT c.league_id, CAST(c.rows AS BIGINT) AS rows, CAST(c.pre AS BIGINT) AS pre_season_rows,
       CAST(c.nulls AS BIGINT) AS null_team_rows, CAST(coalesce(k.kept, 0) AS BIGINT) AS kept_rows,
       CAST(greatest(c.rows - c.pre - c.nulls - coalesce(k.kept, 0), 0) AS BIGINT) AS superseded_rows
FROM counts c LEFT JOIN kept k ON k.league_id = c.league_id

WITH distinct_rows AS (
    SELECT league_id, event_total, last_rank, league_entry, rank, rank_sort, total, entry_name, player_name,
           update, best_gw, progress, count(*) AS c
    FROM standings_log GROUP BY ALL
),
per_team AS (
    SELECT league_id, update, league_entry, sum(c) AS n, count(*) AS d FROM distinct_rows GROUP BY ALL
),
snapshots AS (
    SELECT league_id, update, sum(n) AS rows, count(league_entry) AS teams, sum(d) AS distinct_rows,
           max(n) FILTER (WHERE league_entry IS NOT NULL) AS most,
           bool_and(d = 1) FILTER (WHERE league_entry IS NOT NULL) AS exact
    FROM per_team GROUP BY league_id, update
)
SELECT league_id, timezone('UTC', update) AS update, CAST(rows AS BIGINT) AS rows, CAST(teams AS BIGINT) AS teams,
       CAST(distinct_rows AS BIGINT) AS distinct_rows, exact
FROM snapshots WHERE most > 1

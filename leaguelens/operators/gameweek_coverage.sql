WITH {{latest_periods}}, {{gameweek_table}},
teams AS (
    SELECT league_id, TRY_CAST(substring(gameweek, 3) AS INTEGER) AS round, count(DISTINCT league_entry) AS teams
    FROM gameweek_table GROUP BY ALL
),
spans AS (
    SELECT league_id, min(round) AS a, max(round) AS b FROM teams GROUP BY league_id
)
SELECT s.league_id, CAST(p.id AS INTEGER) AS round, p.gameweek,
       CAST(coalesce(t.teams, 0) AS BIGINT) AS teams, coalesce(t.teams, 0) > 0 AS covered
FROM spans s
JOIN periods p ON p.id BETWEEN s.a AND s.b
LEFT JOIN teams t ON t.league_id = s.league_id AND t.round = p.id

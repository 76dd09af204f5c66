WITH {{latest_periods}}, {{gameweek_table}}
SELECT l.league_id, timezone('UTC', coalesce(max(g.update), TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS mark
FROM (SELECT DISTINCT league_id FROM standings_log) l
LEFT JOIN gameweek_table g ON g.league_id = l.league_id
GROUP BY l.league_id

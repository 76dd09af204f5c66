WITH captures AS (
    SELECT league_id, league_entry, update, max(player_name) AS new_name
    FROM (SELECT * FROM standings_log UNION ALL BY NAME SELECT * FROM spring_log)
    WHERE league_entry IS NOT NULL AND player_name IS NOT NULL
    GROUP BY league_id, league_entry, update
)
SELECT league_id, league_entry, timezone('UTC', update) AS changed_at, old_name, new_name
FROM (SELECT *, lag(new_name) OVER (PARTITION BY league_id, league_entry ORDER BY update) AS old_name FROM captures)
WHERE old_name <> new_name

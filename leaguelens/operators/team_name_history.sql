SELECT league_id, league_entry, entry_name,
       timezone('UTC', min(update)) AS first_seen, timezone('UTC', max(update)) AS last_seen,
       CAST(count(*) AS BIGINT) AS rows
FROM standings_log
WHERE league_entry IS NOT NULL AND entry_name IS NOT NULL
GROUP BY league_id, league_entry, entry_name

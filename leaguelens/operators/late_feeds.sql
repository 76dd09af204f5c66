WITH marks AS (SELECT league_id, max(update) AS mark FROM standings_log GROUP BY league_id)
SELECT f.league_id, timezone('UTC', f.fetched_at) AS fetched_at, timezone('UTC', f.landed_at) AS landed_at,
       timezone('UTC', m.mark) AS mark
FROM league_feeds f JOIN marks m ON m.league_id = f.league_id
WHERE date_trunc('second', f.fetched_at) <= m.mark

SELECT league_id, timezone('UTC', fetched_at) AS fetched_at, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT payload) AS BIGINT) AS payloads,
       timezone('UTC', min(landed_at)) AS first_landed, timezone('UTC', max(landed_at)) AS last_landed
FROM league_feeds
GROUP BY league_id, fetched_at
HAVING count(*) > 1

WITH {{feed_documents}}
SELECT league_id, timezone('UTC', fetched_at) AS fetched_at, timezone('UTC', landed_at) AS landed_at, reason
FROM feed_docs WHERE reason IS NOT NULL

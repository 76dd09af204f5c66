WITH {{feed_documents}},
items AS (
    SELECT league_id, fetched_at, unnest(doc.league_entries) AS e
    FROM feed_docs WHERE entries_kind = 'ARRAY'
)
SELECT league_id, timezone('UTC', fetched_at) AS fetched_at, e.id AS id, e.entry_name AS entry_name,
       e.player_first_name AS player_first_name, e.player_last_name AS player_last_name,
       coalesce(e.player_first_name, '') || ' ' || coalesce(e.player_last_name, '') AS player_name
FROM items

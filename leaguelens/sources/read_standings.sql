WITH {{feed_documents}},
items AS (
    SELECT league_id, fetched_at, landed_at, doc.standings AS st, unnest(range(1, len(doc.standings) + 1)) AS i
    FROM feed_docs WHERE reason IS NULL
)
SELECT league_id, timezone('UTC', fetched_at) AS fetched_at, timezone('UTC', landed_at) AS landed_at,
       CAST(i - 1 AS INTEGER) AS pos, st[i].event_total AS event_total, st[i].last_rank AS last_rank,
       st[i].league_entry AS league_entry, st[i].rank AS rank, st[i].rank_sort AS rank_sort, st[i].total AS total
FROM items

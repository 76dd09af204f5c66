-- Each league's entries from its latest payload holding an entries array (least landed_at on ties).
latest_entry_docs AS (
    SELECT * FROM (
        SELECT league_id, fetched_at, doc.league_entries AS entries,
               row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, landed_at ASC) AS rn
        FROM feed_docs WHERE entries_kind = 'ARRAY'
    ) WHERE rn = 1
),
current_entries AS (
    SELECT league_id, fetched_at, e.id AS id, e.entry_name AS entry_name,
           coalesce(e.player_first_name, '') || ' ' || coalesce(e.player_last_name, '') AS player_name
    FROM (SELECT league_id, fetched_at, unnest(entries) AS e FROM latest_entry_docs)
)

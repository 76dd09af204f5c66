-- Landed payloads classified and, where they are JSON objects, decoded with the declared fields.
feed_kinds AS (
    SELECT league_id, fetched_at, landed_at, payload,
           CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) END AS kind
    FROM league_feeds
),
feed_docs AS (
    SELECT league_id, fetched_at, landed_at, payload,
           CASE WHEN kind = 'OBJECT' THEN json_type(payload, '$.standings') END AS standings_kind,
           CASE WHEN kind = 'OBJECT' THEN json_type(payload, '$.league_entries') END AS entries_kind,
           CASE WHEN kind = 'OBJECT' THEN json_transform(payload,
               '{"standings":[{"event_total":"BIGINT","last_rank":"INTEGER","league_entry":"BIGINT","rank":"INTEGER","rank_sort":"INTEGER","total":"BIGINT"}],"league_entries":[{"id":"BIGINT","entry_name":"VARCHAR","player_first_name":"VARCHAR","player_last_name":"VARCHAR"}]}') END AS doc,
           CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(payload, '$.standings') IS DISTINCT FROM 'ARRAY' THEN 'no_standings' END AS reason
    FROM feed_kinds
)

-- Enriched snapshot rows of every ingestible landed payload.
feed_standing_rows AS (
    SELECT row_number() OVER () AS rid, league_id, date_trunc('second', fetched_at) AS update,
           list_max([x.event_total FOR x IN doc.standings]) AS top, doc.league_entries AS entries, s
    FROM (SELECT *, unnest(doc.standings) AS s FROM feed_docs WHERE reason IS NULL)
),
feed_entry_rows AS (
    SELECT rid, unnest(entries) AS e FROM feed_standing_rows
),
feed_snapshots AS (
    SELECT r.league_id, r.s.event_total AS event_total, r.s.last_rank AS last_rank,
           r.s.league_entry AS league_entry, r.s.rank AS rank, r.s.rank_sort AS rank_sort, r.s.total AS total,
           m.e.entry_name AS entry_name,
           CASE WHEN m.rid IS NOT NULL
                THEN coalesce(m.e.player_first_name, '') || ' ' || coalesce(m.e.player_last_name, '') END AS player_name,
           r.update,
           CASE WHEN r.s.event_total = r.top THEN 'best' ELSE '' END AS best_gw,
           CASE WHEN r.s.rank < r.s.last_rank THEN 'green' WHEN r.s.rank > r.s.last_rank THEN 'red' ELSE '' END AS progress
    FROM feed_standing_rows r
    LEFT JOIN feed_entry_rows m ON m.rid = r.rid AND m.e.id = r.s.league_entry
)

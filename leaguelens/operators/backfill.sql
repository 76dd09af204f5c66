-- Hand-entered standings with current names and per-snapshot flags.
history_top AS (
    SELECT league_id, update, max(event_total) AS top FROM history_standings GROUP BY league_id, update
),
backfill AS (
    SELECT h.league_id, h.event_total, h.last_rank, h.league_entry, h.rank, h.rank_sort, h.total,
           c.entry_name, c.player_name, h.update,
           CASE WHEN h.event_total = t.top THEN 'best' ELSE '' END AS best_gw,
           CASE WHEN h.rank < h.last_rank THEN 'green' WHEN h.rank > h.last_rank THEN 'red' ELSE '' END AS progress
    FROM history_standings h
    LEFT JOIN current_entries c ON c.league_id = h.league_id AND c.id = h.league_entry
    LEFT JOIN history_top t ON t.league_id = h.league_id AND t.update = h.update
)

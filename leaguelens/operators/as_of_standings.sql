WITH seen AS (
    SELECT * FROM standings_log WHERE update <= TIMESTAMPTZ '2026-01-15 12:00:00+00'
),
last_capture AS (SELECT league_id, max(update) AS s FROM seen GROUP BY league_id),
snapshot AS (
    SELECT x.* FROM seen x JOIN last_capture l ON x.league_id = l.league_id AND x.update = l.s
    WHERE x.league_entry IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY league_id, league_entry
        ORDER BY total DESC, event_total DESC, rank_sort ASC, entry_name ASC NULLS LAST) AS rn
    FROM snapshot
)
SELECT league_id, league_entry, timezone('UTC', update) AS update, event_total, last_rank, rank, rank_sort, total,
       entry_name
FROM ranked WHERE rn = 1

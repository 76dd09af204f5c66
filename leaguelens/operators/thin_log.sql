WITH {{latest_periods}},
captures AS (
    SELECT * FROM standings_log WHERE league_entry IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, league_entry, update
        ORDER BY total DESC NULLS LAST, event_total DESC NULLS LAST, best_gw DESC NULLS LAST, progress DESC NULLS LAST,
                 rank NULLS LAST, rank_sort NULLS LAST, last_rank NULLS LAST, entry_name NULLS LAST, player_name NULLS LAST
    ) = 1
),
told AS (
    SELECT *, hash(event_total, last_rank, rank, rank_sort, total, entry_name, player_name, best_gw, progress) AS says FROM captures
),
placed AS (
    SELECT t.*, p.gameweek FROM told t
    LEFT JOIN periods p ON t.update >= p.deadline_time AND (p.next_deadline_time IS NULL OR t.update < p.next_deadline_time)
)
SELECT league_id, event_total, last_rank, league_entry, rank, rank_sort, total, entry_name, player_name,
       timezone('UTC', update) AS update, best_gw, progress
FROM placed
QUALIFY lag(says) OVER (PARTITION BY league_id, league_entry ORDER BY update) IS DISTINCT FROM says
     OR (gameweek IS NOT NULL AND update = max(update) OVER (PARTITION BY league_id, league_entry, gameweek))

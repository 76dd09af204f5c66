WITH {{latest_periods}},
lab AS (
    SELECT l.*, p.gameweek AS gw
    FROM standings_log l
    LEFT JOIN periods p
      ON l.update >= p.deadline_time AND (p.next_deadline_time IS NULL OR l.update < p.next_deadline_time)
),
newest AS (
    SELECT league_id, league_entry, gw, max(update) AS m
    FROM lab WHERE gw IS NOT NULL AND league_entry IS NOT NULL
    GROUP BY league_id, league_entry, gw
)
SELECT lab.league_id, lab.event_total, lab.last_rank, lab.league_entry, lab.rank, lab.rank_sort, lab.total,
       lab.entry_name, lab.player_name, timezone('UTC', lab.update) AS update, lab.best_gw, lab.progress,
       CASE WHEN lab.update = n.m THEN lab.gw ELSE '' END AS gameweek
FROM lab
LEFT JOIN newest n ON n.league_id = lab.league_id AND n.league_entry = lab.league_entry AND n.gw = lab.gw

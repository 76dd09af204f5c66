WITH {{latest_periods}}
SELECT l.league_id, l.event_total, l.last_rank, l.league_entry, l.rank, l.rank_sort, l.total, l.entry_name,
       l.player_name, timezone('UTC', l.update) AS update, l.best_gw, l.progress, p.gameweek AS gw
FROM standings_log l
LEFT JOIN periods p
  ON l.update >= p.deadline_time AND (p.next_deadline_time IS NULL OR l.update < p.next_deadline_time)

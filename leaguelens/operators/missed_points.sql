WITH {{latest_periods}}, {{gameweek_table}},
rounds AS (SELECT *, TRY_CAST(substr(gameweek, 3) AS INTEGER) AS round FROM gameweek_table)
SELECT r.league_id, r.league_entry, r.gameweek, r.total AS recorded_total,
       n.total - n.event_total AS final_total, n.total - n.event_total - r.total AS missed_points
FROM rounds r
JOIN rounds n ON n.league_id = r.league_id AND n.league_entry = r.league_entry AND n.round = r.round + 1
WHERE n.total - n.event_total <> r.total

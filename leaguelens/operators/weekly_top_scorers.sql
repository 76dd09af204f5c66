WITH {{latest_periods}}, {{gameweek_table}},
ranked AS (
    SELECT gameweek,
           row_number() OVER (PARTITION BY gameweek ORDER BY event_total DESC NULLS LAST, league_id ASC, league_entry ASC) AS position,
           league_id, league_entry, entry_name, event_total, total
    FROM gameweek_table
)
SELECT gameweek, CAST(position AS INTEGER) AS position, league_id, league_entry, entry_name, event_total, total
FROM ranked WHERE position <= 10

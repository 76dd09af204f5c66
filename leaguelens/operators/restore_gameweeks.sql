WITH {{latest_periods}}, {{gameweek_table}},
numbered AS (SELECT *, CAST(substr(gameweek, 3) AS INTEGER) AS round FROM gameweek_table),
restored AS (
    SELECT n.league_id, n.league_entry, p.gameweek, n.total - n.event_total AS total, n.last_rank AS rank,
           n.entry_name, n.player_name, b.rank AS last_rank,
           CASE WHEN b.round IS NOT NULL THEN n.total - n.event_total - b.total
                WHEN p.id = 1 THEN n.total - n.event_total END AS event_total
    FROM numbered n
    JOIN periods p ON p.id = n.round - 1
    LEFT JOIN numbered b ON b.league_id = n.league_id AND b.league_entry = n.league_entry AND b.round = n.round - 2
    WHERE NOT EXISTS (FROM numbered o WHERE o.league_id = n.league_id AND o.league_entry = n.league_entry AND o.round = n.round - 1)
),
complete AS (
    SELECT *, false AS restored FROM gameweek_table
    UNION ALL BY NAME
    SELECT *, CASE WHEN rank < last_rank THEN 'green' WHEN rank > last_rank THEN 'red' ELSE '' END AS progress, true AS restored
    FROM restored
)
SELECT league_id, event_total, last_rank, league_entry, rank, rank_sort, total, entry_name, player_name,
       timezone('UTC', update) AS update,
       CASE WHEN NOT restored THEN best_gw
            WHEN event_total = max(event_total) OVER (PARTITION BY league_id, gameweek) THEN 'best' ELSE '' END AS best_gw,
       progress, gameweek, restored
FROM complete

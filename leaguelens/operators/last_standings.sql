WITH {{latest_periods}}, {{gameweek_table}},
latest AS (
    SELECT league_id, max(TRY_CAST(substring(gameweek, 3) AS INTEGER)) AS n FROM gameweek_table GROUP BY league_id
),
latest_rows AS (
    SELECT g.* FROM gameweek_table g JOIN latest l ON g.league_id = l.league_id AND g.gameweek = 'GW' || CAST(l.n AS VARCHAR)
)
SELECT league_id, gameweek,
       CAST(row_number() OVER (PARTITION BY league_id ORDER BY rank_sort ASC NULLS LAST, league_entry ASC) AS INTEGER) AS position,
       league_entry, event_total, last_rank, rank, rank_sort, total, entry_name, player_name, best_gw,
       CASE progress WHEN 'green' THEN '🟢⬆️' WHEN 'red' THEN '🔴⬇️' WHEN '' THEN '➖' END AS progress_symbol
FROM latest_rows

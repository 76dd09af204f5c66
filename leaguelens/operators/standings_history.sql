WITH {{latest_periods}}, {{gameweek_table}},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY league_id ORDER BY update ASC, rank_sort ASC NULLS LAST, league_entry ASC) AS position
    FROM gameweek_table
)
SELECT league_id, event_total, last_rank, league_entry, rank, rank_sort, total, entry_name, player_name,
       timezone('UTC', update) AS update, best_gw, progress, gameweek, CAST(position AS INTEGER) AS position,
       CAST(row_number() OVER (
           PARTITION BY league_id ORDER BY update DESC, rank ASC NULLS LAST, position ASC) AS INTEGER) AS show_order
FROM numbered

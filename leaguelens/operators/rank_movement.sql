WITH {{latest_periods}}, {{gameweek_table}},
numbered AS (
    SELECT league_id, league_entry, gameweek, TRY_CAST(substring(gameweek, 3) AS INTEGER) AS round, rank
    FROM gameweek_table
),
with_previous AS (
    SELECT *, lag(rank) OVER (PARTITION BY league_id, league_entry ORDER BY round) AS previous_rank FROM numbered
)
SELECT league_id, league_entry, gameweek, round, rank, previous_rank, previous_rank - rank AS places
FROM with_previous

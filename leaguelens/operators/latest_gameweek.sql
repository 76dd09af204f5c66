WITH {{latest_periods}}, {{gameweek_table}},
rounds AS (
    SELECT league_id, max(TRY_CAST(substring(gameweek, 3) AS INTEGER)) AS round FROM gameweek_table GROUP BY league_id
)
SELECT league_id, round, 'GW' || CAST(round AS VARCHAR) AS latest FROM rounds WHERE round IS NOT NULL

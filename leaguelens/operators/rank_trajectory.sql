WITH {{latest_periods}}, {{gameweek_table}}
SELECT league_id, league_entry, CAST(count(*) AS INTEGER) AS rounds,
       list(gameweek ORDER BY TRY_CAST(substring(gameweek, 3) AS INTEGER)) AS gameweeks,
       list(rank ORDER BY TRY_CAST(substring(gameweek, 3) AS INTEGER)) AS ranks,
       list(total ORDER BY TRY_CAST(substring(gameweek, 3) AS INTEGER)) AS totals
FROM gameweek_table
GROUP BY league_id, league_entry

WITH {{latest_periods}}, {{gameweek_table}}
SELECT league_id, gameweek, CAST(count(*) AS BIGINT) AS teams,
       CAST(count(*) FILTER (WHERE progress = 'green') AS BIGINT) AS greens,
       CAST(count(*) FILTER (WHERE progress = 'red') AS BIGINT) AS reds,
       CAST(count(*) FILTER (WHERE best_gw = 'best') AS BIGINT) AS bests,
       max(event_total) AS top_points
FROM gameweek_table
GROUP BY league_id, gameweek

WITH {{latest_periods}}, {{gameweek_table}}
SELECT league_id, league_entry, gameweek, total,
       CASE WHEN total IS NULL THEN 1
            ELSE rank() OVER (PARTITION BY gameweek ORDER BY total DESC NULLS LAST) END AS overall_rank,
       count(*) OVER (PARTITION BY gameweek) AS teams
FROM gameweek_table

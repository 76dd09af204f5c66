WITH days AS (
    SELECT DISTINCT league_id, CAST(timezone('UTC', update) AS DATE) AS day FROM standings_log
),
gaps AS (
    SELECT league_id, day,
           date_diff('day', lag(day) OVER (PARTITION BY league_id ORDER BY day), day) - 1 AS gap
    FROM days
)
SELECT league_id, min(day) AS first_day, max(day) AS last_day,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(*) AS INTEGER) AS missing_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM gaps GROUP BY league_id

WITH snapshots AS (SELECT DISTINCT league_id, update FROM standings_log),
spells AS (
    SELECT update + INTERVAL 36 HOUR AS begins,
           coalesce(lead(update) OVER (PARTITION BY league_id ORDER BY update), (SELECT max(update) FROM snapshots)) AS ends
    FROM snapshots
),
days AS (
    SELECT CAST(unnest(generate_series(
        date_trunc('day', timezone('UTC', min(update))), date_trunc('day', timezone('UTC', max(update))), INTERVAL 1 DAY
    )) AS DATE) AS day FROM snapshots
),
instants AS (
    SELECT begins AS moment FROM spells WHERE begins < ends
    UNION SELECT timezone('UTC', CAST(day AS TIMESTAMP)) FROM days
),
counts AS (
    SELECT moment, CAST(timezone('UTC', moment) AS DATE) AS day,
           (SELECT count(*) FROM spells WHERE begins <= moment AND moment < ends) AS overdue
    FROM instants
)
SELECT d.day,
       (SELECT count(DISTINCT league_id) FROM snapshots s WHERE CAST(timezone('UTC', s.update) AS DATE) <= d.day) AS known_leagues,
       max(c.overdue) AS overdue_leagues,
       CASE WHEN max(c.overdue) > 0 THEN arg_min(c.moment, (-c.overdue, c.moment)) END AS peak_from
FROM days d JOIN counts c USING (day) GROUP BY d.day

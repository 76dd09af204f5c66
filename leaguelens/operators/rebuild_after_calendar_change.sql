WITH versions AS (
    SELECT row_number() OVER (ORDER BY fetched_at DESC) AS v,
           json_transform(payload, '{"events":[{"id":"INTEGER","deadline_time":"VARCHAR"}]}').events AS evs
    FROM calendar_feeds
),
rounds AS (SELECT v, evs, unnest(range(1, len(evs) + 1)) AS i FROM versions WHERE v <= 2),
version_periods AS (
    SELECT v, 'GW' || CAST(evs[i].id AS VARCHAR) AS gameweek, TRY_CAST(evs[i].deadline_time AS TIMESTAMPTZ) AS d,
           TRY_CAST(evs[i + 1].deadline_time AS TIMESTAMPTZ) AS nd
    FROM rounds
),
newest AS (
    SELECT p.v, l.league_id, l.league_entry, p.gameweek, l.update, l.total
    FROM standings_log l
    JOIN version_periods p ON l.update >= p.d AND (p.nd IS NULL OR l.update < p.nd)
    WHERE l.league_entry IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.v, l.league_id, l.league_entry, p.gameweek ORDER BY l.update DESC, l.total DESC NULLS LAST
    ) = 1
),
before AS (SELECT * FROM newest WHERE v = 2),
after AS (SELECT * FROM newest WHERE v = 1)
SELECT league_id, league_entry, gameweek,
       CASE WHEN b.v IS NULL THEN 'enter' WHEN a.v IS NULL THEN 'leave' ELSE 'change' END AS change,
       timezone('UTC', b.update) AS old_update, timezone('UTC', a.update) AS new_update,
       b.total AS old_total, a.total AS new_total
FROM before b FULL JOIN after a USING (league_id, league_entry, gameweek)
WHERE b.update IS DISTINCT FROM a.update

WITH versions AS (
    SELECT row_number() OVER (ORDER BY fetched_at DESC) AS v,
           json_transform(payload, '{"events":[{"id":"INTEGER","deadline_time":"VARCHAR"}]}').events AS evs
    FROM calendar_feeds
),
rounds AS (SELECT v, evs, unnest(range(1, len(evs) + 1)) AS i FROM versions WHERE v <= 2),
version_periods AS (
    SELECT v, i AS pos, evs[i].id AS id, TRY_CAST(evs[i].deadline_time AS TIMESTAMPTZ) AS d,
           TRY_CAST(evs[i + 1].deadline_time AS TIMESTAMPTZ) AS nd
    FROM rounds
),
instants AS (SELECT league_id, update, count(*) AS n FROM standings_log GROUP BY league_id, update),
matches AS (
    SELECT i.league_id, i.update, p.v, arg_min(p.id, p.pos) AS period_id
    FROM instants i JOIN version_periods p ON i.update >= p.d AND (p.nd IS NULL OR i.update < p.nd)
    GROUP BY i.league_id, i.update, p.v
),
compared AS (
    SELECT i.league_id, i.n, m1.period_id AS new_id, m2.period_id AS old_id
    FROM instants i
    LEFT JOIN matches m1 ON m1.league_id = i.league_id AND m1.update = i.update AND m1.v = 1
    LEFT JOIN matches m2 ON m2.league_id = i.league_id AND m2.update = i.update AND m2.v = 2
)
SELECT league_id, CAST(sum(CASE WHEN new_id IS DISTINCT FROM old_id THEN n ELSE 0 END) AS BIGINT) AS rows_moved
FROM compared GROUP BY league_id

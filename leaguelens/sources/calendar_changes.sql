WITH versions AS (
    SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS version,
           json_transform(payload, '{"events":[{"id":"INTEGER","deadline_time":"VARCHAR"}]}').events AS evs
    FROM calendar_feeds
),
rounds AS (
    SELECT version, fetched_at, evs, unnest(range(1, len(evs) + 1)) AS i FROM versions
),
deadlines AS (
    SELECT version, true AS listed, evs[i].id AS id, TRY_CAST(evs[i].deadline_time AS TIMESTAMPTZ) AS d FROM rounds
),
pairs AS (
    SELECT coalesce(n.version, o.version + 1) AS version, coalesce(n.id, o.id) AS id,
           o.d AS old_deadline, n.d AS new_deadline, n.listed AND o.listed AS in_both
    FROM (SELECT * FROM deadlines) n
    FULL OUTER JOIN (SELECT * FROM deadlines) o ON n.version = o.version + 1 AND n.id = o.id
)
SELECT timezone('UTC', v.fetched_at) AS fetched_at, CAST(p.id AS INTEGER) AS id,
       timezone('UTC', p.old_deadline) AS old_deadline, timezone('UTC', p.new_deadline) AS new_deadline
FROM pairs p JOIN versions v ON v.version = p.version
WHERE p.version > 1 AND (p.in_both IS NULL OR p.old_deadline IS DISTINCT FROM p.new_deadline)

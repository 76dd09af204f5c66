WITH versions AS (
    SELECT fetched_at,
           json_transform(payload, '{"events":[{"id":"INTEGER","deadline_time":"VARCHAR"}]}').events AS evs
    FROM calendar_feeds
),
rounds AS (
    SELECT fetched_at, evs, unnest(range(1, len(evs) + 1)) AS i FROM versions
),
parsed AS (
    SELECT fetched_at, TRY_CAST(evs[i].deadline_time AS TIMESTAMPTZ) AS d,
           TRY_CAST(evs[i + 1].deadline_time AS TIMESTAMPTZ) AS nd
    FROM rounds
),
stats AS (
    SELECT fetched_at, CAST(count(*) AS INTEGER) AS events,
           CAST(count(*) FILTER (WHERE d IS NULL) AS INTEGER) AS missing,
           CAST(count(*) FILTER (WHERE d IS NOT NULL AND nd IS NOT NULL AND nd <= d) AS INTEGER) AS disorder
    FROM parsed GROUP BY fetched_at
)
SELECT timezone('UTC', v.fetched_at) AS fetched_at,
       coalesce(s.events, 0) AS events, coalesce(s.missing, 0) AS missing, coalesce(s.disorder, 0) AS disorder,
       coalesce(s.missing, 0) = 0 AND coalesce(s.disorder, 0) = 0 AND coalesce(s.events, 0) > 0 AS valid
FROM versions v LEFT JOIN stats s USING (fetched_at)

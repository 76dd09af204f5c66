-- Periods of the latest calendar version: position, id, name, deadline, next element's deadline, label.
latest_calendar AS (
    SELECT json_transform(payload, '{"events":[{"id":"INTEGER","name":"VARCHAR","deadline_time":"VARCHAR"}]}').events AS evs
    FROM calendar_feeds
    ORDER BY fetched_at DESC
    LIMIT 1
),
calendar_index AS (
    SELECT unnest(range(1, len(evs) + 1)) AS i, evs FROM latest_calendar
),
periods AS (
    SELECT CAST(i - 1 AS INTEGER) AS pos,
           evs[i].id AS id,
           evs[i].name AS name,
           TRY_CAST(evs[i].deadline_time AS TIMESTAMPTZ) AS deadline_time,
           TRY_CAST(evs[i + 1].deadline_time AS TIMESTAMPTZ) AS next_deadline_time,
           'GW' || CAST(evs[i].id AS VARCHAR) AS gameweek
    FROM calendar_index
)

SELECT league_id, coalesce(bool_or(update <= TIMESTAMPTZ '2025-08-31 00:00:00+00'), false) AS present
FROM (
    SELECT league_id, update FROM standings_log
    UNION ALL
    SELECT league_id, CAST(NULL AS TIMESTAMPTZ) AS update FROM history_standings
)
GROUP BY league_id

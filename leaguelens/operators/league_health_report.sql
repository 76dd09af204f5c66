WITH {{feed_documents}},
distinct_rows AS (
    SELECT league_id, event_total, last_rank, league_entry, rank, rank_sort, total, entry_name, player_name,
           update, best_gw, progress, count(*) AS c
    FROM standings_log GROUP BY ALL
),
stored AS (
    SELECT league_id, sum(c) AS log_rows, count(DISTINCT update) AS snapshots, count(*) AS dct,
           coalesce(sum(c) FILTER (WHERE entry_name IS NULL), 0) AS unnamed,
           min(update) AS first_update, max(update) AS last_update
    FROM distinct_rows GROUP BY league_id
),
landed AS (
    SELECT league_id, count(*) AS feed_rows, count(*) FILTER (WHERE reason IS NOT NULL) AS bad
    FROM feed_docs GROUP BY league_id
),
leagues AS (SELECT league_id FROM stored UNION SELECT league_id FROM landed)
SELECT l.league_id, CAST(coalesce(s.log_rows, 0) AS BIGINT) AS log_rows,
       CAST(coalesce(s.snapshots, 0) AS BIGINT) AS snapshots,
       CAST(coalesce(s.log_rows - s.dct, 0) AS BIGINT) AS replayed_rows,
       CAST(coalesce(s.unnamed, 0) AS BIGINT) AS unnamed_rows,
       timezone('UTC', s.first_update) AS first_update, timezone('UTC', s.last_update) AS last_update,
       CAST(coalesce(f.feed_rows, 0) AS BIGINT) AS feed_rows, CAST(coalesce(f.bad, 0) AS BIGINT) AS bad_feeds
FROM leagues l
LEFT JOIN stored s ON s.league_id = l.league_id
LEFT JOIN landed f ON f.league_id = l.league_id

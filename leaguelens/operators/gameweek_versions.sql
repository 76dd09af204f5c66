WITH {{latest_periods}}, {{feed_documents}},
landed AS (
    SELECT league_id, landed_at, date_trunc('second', fetched_at) AS update, unnest(doc.standings) AS s,
           list_max([x.event_total FOR x IN doc.standings]) AS top
    FROM feed_docs WHERE reason IS NULL
),
known AS (
    SELECT league_id, league_entry, update, total, event_total, best_gw, progress, rank, update AS known_at FROM standings_log
    UNION ALL
    SELECT league_id, s.league_entry, update, s.total, s.event_total, CASE WHEN s.event_total = top THEN 'best' ELSE '' END,
           CASE WHEN s.rank < s.last_rank THEN 'green' WHEN s.rank > s.last_rank THEN 'red' ELSE '' END, s.rank, landed_at
    FROM landed
),
placed AS (
    SELECT DISTINCT k.*, p.gameweek FROM known k
    JOIN periods p ON k.update >= p.deadline_time AND (p.next_deadline_time IS NULL OR k.update < p.next_deadline_time)
    WHERE k.league_entry IS NOT NULL
),
moments AS (SELECT DISTINCT league_id, league_entry, gameweek, known_at AS moment FROM placed),
held AS (
    SELECT m.*, p.event_total, p.total, p.rank
    FROM moments m JOIN placed p USING (league_id, league_entry, gameweek)
    WHERE p.known_at <= m.moment
    QUALIFY row_number() OVER (
        PARTITION BY league_id, league_entry, gameweek, m.moment
        ORDER BY p.update DESC, p.total DESC NULLS LAST, p.event_total DESC NULLS LAST, p.best_gw DESC NULLS LAST,
                 p.progress DESC NULLS LAST, p.rank NULLS LAST
    ) = 1
),
begun AS (
    SELECT * FROM held
    WINDOW team AS (PARTITION BY league_id, league_entry, gameweek ORDER BY moment)
    QUALIFY row_number() OVER team = 1
         OR lag(event_total) OVER team IS DISTINCT FROM event_total
         OR lag(total) OVER team IS DISTINCT FROM total
         OR lag(rank) OVER team IS DISTINCT FROM rank
)
SELECT league_id, league_entry, gameweek, timezone('UTC', moment) AS known_from,
       timezone('UTC', lead(moment) OVER (PARTITION BY league_id, league_entry, gameweek ORDER BY moment)) AS known_to,
       event_total, total, rank
FROM begun

WITH kinds AS (
    SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) END AS kind FROM head_to_head_feeds
),
latest AS (
    SELECT league_id, fetched_at, json_transform(payload,
        '{"standings":[{"league_entry":"BIGINT","rank":"INTEGER","matches_won":"BIGINT","matches_drawn":"BIGINT","matches_lost":"BIGINT","points_for":"BIGINT"}],"league_entries":[{"id":"BIGINT","entry_name":"VARCHAR","player_first_name":"VARCHAR","player_last_name":"VARCHAR"}]}') AS doc
    FROM kinds
    WHERE CASE WHEN kind = 'OBJECT' THEN json_extract_string(payload, '$.league.scoring') = 'h'
                    AND json_type(payload, '$.standings') = 'ARRAY' END
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, landed_at) = 1
),
teams AS (
    SELECT league_id, fetched_at, unnest(doc.standings) AS s, generate_subscripts(doc.standings, 1) AS pos FROM latest
),
counted AS (
    SELECT * FROM teams WHERE s.league_entry IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, s.league_entry ORDER BY pos) = 1
),
entries AS (
    SELECT league_id, unnest(doc.league_entries) AS e, generate_subscripts(doc.league_entries, 1) AS pos FROM latest
),
names AS (
    SELECT league_id, e.id AS league_entry, e.entry_name AS entry_name,
           coalesce(e.player_first_name, '') || ' ' || coalesce(e.player_last_name, '') AS player_name
    FROM entries QUALIFY row_number() OVER (PARTITION BY league_id, e.id ORDER BY pos) = 1
)
SELECT c.league_id, c.s.league_entry AS league_entry, timezone('UTC', c.fetched_at) AS fetched_at,
       n.entry_name, n.player_name, c.s.rank AS rank, c.s.matches_won AS matches_won,
       c.s.matches_drawn AS matches_drawn, c.s.matches_lost AS matches_lost, c.s.points_for AS points_for
FROM counted c LEFT JOIN names n ON n.league_id = c.league_id AND n.league_entry = c.s.league_entry

WITH {{feed_documents}}, {{feed_snapshots}}, {{current_entries_fragment}}, {{backfill}}, {{latest_periods}},
needing AS (
    SELECT league_id FROM history_standings
    EXCEPT SELECT league_id FROM standings_log WHERE update <= TIMESTAMPTZ '2025-08-31 00:00:00+00'
),
log_after AS (
    SELECT * FROM standings_log
    UNION ALL BY NAME SELECT * FROM backfill WHERE league_id IN (SELECT league_id FROM needing)
    UNION ALL BY NAME SELECT * FROM feed_snapshots
),
{{gameweek_table:log_after}},
scored AS (SELECT * FROM gameweek_table WHERE event_total IS NOT NULL),
shares AS (
    SELECT a.league_id, a.league_entry, a.gameweek,
           avg(CASE WHEN b.event_total < a.event_total THEN 1.0 WHEN b.event_total = a.event_total THEN 0.5 ELSE 0.0 END) AS share
    FROM scored a JOIN scored b ON b.league_id = a.league_id AND b.gameweek = a.gameweek AND b.league_entry <> a.league_entry
    GROUP BY ALL
),
all_play AS (SELECT league_id, league_entry, avg(share) AS share, count(*) AS rounds FROM shares GROUP BY ALL),
matches AS ({{head_to_head_table}})
SELECT m.league_id, m.league_entry, m.entry_name, m.player_name,
       round((matches_won + matches_drawn / 2) / nullif(matches_won + matches_drawn + matches_lost, 0), 9) AS played_share,
       round(share, 9) AS all_play_share, coalesce(rounds, 0) AS rounds
FROM matches m LEFT JOIN all_play USING (league_id, league_entry)

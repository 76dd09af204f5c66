-- Each team's newest snapshot per period of the latest calendar, over the rows of {{log}}.
labelled AS (
    SELECT l.*, p.gameweek
    FROM {{log}} l
    JOIN periods p
      ON l.update >= p.deadline_time AND (p.next_deadline_time IS NULL OR l.update < p.next_deadline_time)
    WHERE l.league_entry IS NOT NULL
),
gameweek_table AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, league_entry, gameweek
            ORDER BY update DESC, total DESC NULLS LAST, event_total DESC NULLS LAST,
                     best_gw DESC NULLS LAST, progress DESC NULLS LAST,
                     player_name DESC NULLS LAST, last_rank DESC NULLS LAST,
                     rank DESC NULLS LAST, rank_sort DESC NULLS LAST, entry_name DESC NULLS LAST
        ) AS rn
        FROM labelled
    ) WHERE rn = 1
)

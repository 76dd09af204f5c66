-- Season leaderboard by rank movement over gameweek_table.
team_counts AS (
    SELECT league_id, league_entry,
           arg_max(entry_name, update) FILTER (WHERE entry_name IS NOT NULL) AS entry_name,
           arg_max(player_name, update) FILTER (WHERE player_name IS NOT NULL) AS player_name,
           CAST(count(*) FILTER (WHERE progress = 'green') AS BIGINT) AS total_green,
           CAST(count(*) FILTER (WHERE progress = 'red') AS BIGINT) AS total_red,
           CAST(count(*) FILTER (WHERE best_gw = 'best') AS BIGINT) AS best_points
    FROM gameweek_table
    GROUP BY league_id, league_entry
),
team_summary AS (
    SELECT league_id,
           CAST(row_number() OVER (
               PARTITION BY league_id
               ORDER BY 2 * total_green - total_red DESC, total_green DESC, total_red ASC, best_points DESC,
                        league_entry ASC) AS INTEGER) AS position,
           league_entry, entry_name, player_name, total_green, total_red,
           CAST(2 * total_green - total_red AS BIGINT) AS progress_points, best_points
    FROM team_counts
)

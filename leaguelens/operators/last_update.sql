SELECT league_id, timezone('UTC', max(update)) AS last_update FROM standings_log GROUP BY league_id

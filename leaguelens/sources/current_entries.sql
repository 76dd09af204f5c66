WITH {{feed_documents}}, {{current_entries_fragment}}
SELECT league_id, timezone('UTC', fetched_at) AS fetched_at, id, entry_name, player_name FROM current_entries

WITH {{feed_documents}}, {{current_entries_fragment}}, {{backfill}}
SELECT league_id, event_total, last_rank, league_entry, rank, rank_sort, total, entry_name, player_name,
       timezone('UTC', update) AS update, best_gw, progress
FROM backfill

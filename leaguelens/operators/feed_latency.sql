SELECT league_id, CAST(count(*) AS BIGINT) AS feeds,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS BIGINT) AS late,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM league_feeds GROUP BY league_id

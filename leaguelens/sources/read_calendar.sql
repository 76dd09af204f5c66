WITH {{latest_periods}}
SELECT pos, id, name, timezone('UTC', deadline_time) AS deadline_time FROM periods

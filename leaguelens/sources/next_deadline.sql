WITH {{latest_periods}}
SELECT id, gameweek,
       timezone('UTC', deadline_time) AS deadline_time,
       timezone('UTC', next_deadline_time) AS next_deadline_time,
       timezone('UTC', next_deadline_time - INTERVAL 1 SECOND) AS end_time
FROM periods

-- The 10000 earliest system events by (timestamp, id).
SELECT * FROM system_logs ORDER BY timestamp, id LIMIT 10000

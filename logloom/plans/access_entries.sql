-- The 10000 earliest requests by (timestamp, id).
SELECT * FROM access_logs ORDER BY timestamp, id LIMIT 10000

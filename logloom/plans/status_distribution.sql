-- Requests per HTTP status.
SELECT status, count(*)::BIGINT AS count FROM access_logs GROUP BY status ORDER BY status

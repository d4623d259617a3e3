-- The ten busiest path values, ties by the value in code-point order.
SELECT path, count(*)::BIGINT AS count
FROM access_logs
GROUP BY path
ORDER BY count DESC, path
LIMIT 10

-- The ten busiest system sources, ties by the source in code-point order.
SELECT source, count(*)::BIGINT AS count
FROM system_logs
GROUP BY source
ORDER BY count DESC, source
LIMIT 10

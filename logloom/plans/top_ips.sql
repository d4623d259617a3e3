-- The ten busiest ip values, ties by the value in code-point order.
SELECT ip, count(*)::BIGINT AS count
FROM access_logs
GROUP BY ip
ORDER BY count DESC, ip
LIMIT 10

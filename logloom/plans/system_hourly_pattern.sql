-- System events per UTC hour of day.
SELECT CAST(((CAST(floor(epoch(timestamp)) AS BIGINT) % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour,
       count(*)::BIGINT AS count
FROM system_logs
GROUP BY 1
ORDER BY 1

-- Requests per hour of day in each line's own local time (instant plus offset).
SELECT CAST((((CAST(floor(epoch(timestamp)) AS BIGINT) + utc_offset_sec) % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour,
       count(*)::BIGINT AS count
FROM access_logs
GROUP BY 1
ORDER BY 1

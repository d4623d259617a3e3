-- Summary report over both stored tables as (section, item, value) text rows.
WITH a AS (SELECT *, CAST((((CAST(floor(epoch(timestamp)) AS BIGINT) + utc_offset_sec) % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour FROM access_logs),
s AS (SELECT *, CAST(((CAST(floor(epoch(timestamp)) AS BIGINT) % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour FROM system_logs),
asum AS (SELECT count(*) AS total, count(DISTINCT ip) AS unique_ips, min(timestamp) AS lo, max(timestamp) AS hi, sum(size) AS bytes FROM a),
ssum AS (SELECT count(*) AS total, count(DISTINCT source) AS us, count(DISTINCT hostname) AS uh, min(timestamp) AS lo, max(timestamp) AS hi FROM s)
SELECT 'access' AS section, 'total' AS item, CAST(total AS VARCHAR) AS value FROM asum WHERE total > 0
UNION ALL SELECT 'access', 'unique_ips', CAST(unique_ips AS VARCHAR) FROM asum WHERE total > 0
UNION ALL SELECT 'access', 'first_entry', strftime(lo AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM asum WHERE total > 0
UNION ALL SELECT 'access', 'last_entry', strftime(hi AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM asum WHERE total > 0
UNION ALL SELECT 'access', 'total_bytes', CAST(CAST(bytes AS BIGINT) AS VARCHAR) FROM asum WHERE total > 0
UNION ALL SELECT * FROM (SELECT 'top_ips', ip, CAST(count(*) AS VARCHAR) FROM a GROUP BY ip ORDER BY count(*) DESC, ip LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'top_paths', path, CAST(count(*) AS VARCHAR) FROM a GROUP BY path ORDER BY count(*) DESC, path LIMIT 5)
UNION ALL SELECT 'status', CAST(status AS VARCHAR), CAST(count(*) AS VARCHAR) FROM a GROUP BY status
UNION ALL SELECT 'access_hours', CAST(hour AS VARCHAR), CAST(count(*) AS VARCHAR) FROM a GROUP BY hour
UNION ALL SELECT 'system', 'total', CAST(total AS VARCHAR) FROM ssum WHERE total > 0
UNION ALL SELECT 'system', 'unique_sources', CAST(us AS VARCHAR) FROM ssum WHERE total > 0
UNION ALL SELECT 'system', 'unique_hosts', CAST(uh AS VARCHAR) FROM ssum WHERE total > 0
UNION ALL SELECT 'system', 'first_entry', strftime(lo AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM ssum WHERE total > 0
UNION ALL SELECT 'system', 'last_entry', strftime(hi AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM ssum WHERE total > 0
UNION ALL SELECT 'levels', level, CAST(count(*) AS VARCHAR) FROM s GROUP BY level
UNION ALL SELECT * FROM (SELECT 'top_sources', source, CAST(count(*) AS VARCHAR) FROM s GROUP BY source ORDER BY count(*) DESC, source LIMIT 5)
UNION ALL SELECT 'system_hours', CAST(hour AS VARCHAR), CAST(count(*) AS VARCHAR) FROM s GROUP BY hour

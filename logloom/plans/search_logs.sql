SELECT 'access' AS kind, id, timestamp, ip AS origin, path AS text
FROM access_logs
WHERE contains(lower(path), 'admin') OR contains(lower(referer), 'admin') OR contains(lower(user_agent), 'admin')
UNION ALL
SELECT 'system', id, timestamp, source, message
FROM system_logs
WHERE contains(lower(source), 'admin') OR contains(lower(message), 'admin') OR contains(lower(hostname), 'admin')

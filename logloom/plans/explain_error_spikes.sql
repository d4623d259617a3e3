WITH hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(timestamp)), max(timestamp), INTERVAL 1 HOUR)) AS hour,
         'error_spike' AS type
  FROM access_logs
  UNION ALL
  SELECT unnest(generate_series(date_trunc('hour', min(timestamp)), max(timestamp), INTERVAL 1 HOUR)), 'syslog_error_spike'
  FROM system_logs WHERE level = 'error'
), errors AS (
  SELECT 'error_spike' AS type, date_trunc('hour', timestamp) AS hour, ip, path, CAST(status AS VARCHAR) AS status, NULL AS source
  FROM access_logs WHERE status >= 400
  UNION ALL
  SELECT 'syslog_error_spike', date_trunc('hour', timestamp), NULL, NULL, NULL, source FROM system_logs WHERE level = 'error'
), counted AS (
  SELECT h.type, h.hour, count(e.hour) AS value FROM hours h LEFT JOIN errors e ON e.type = h.type AND e.hour = h.hour GROUP BY ALL
), scored AS (
  SELECT *, (value - avg(value) OVER t) / nullif(stddev_samp(value) OVER t, 0) AS z FROM counted WINDOW t AS (PARTITION BY type)
), items AS (
  SELECT type, hour, 'ip' AS dimension, ip AS item FROM errors WHERE type = 'error_spike'
  UNION ALL SELECT type, hour, 'path', path FROM errors WHERE type = 'error_spike'
  UNION ALL SELECT type, hour, 'status', status FROM errors WHERE type = 'error_spike'
  UNION ALL SELECT type, hour, 'source', source FROM errors WHERE type = 'syslog_error_spike'
), ranked AS (
  SELECT type, hour, dimension, item, count(*) AS errors,
         row_number() OVER (PARTITION BY type, hour, dimension ORDER BY count(*) DESC, item) AS rank
  FROM items GROUP BY type, hour, dimension, item
)
SELECT s.type, s.hour AS timestamp, round(s.z, 2) AS z_score, r.dimension, CAST(r.rank AS INTEGER) AS rank, r.item, r.errors,
       r.errors / s.value AS share
FROM scored s JOIN ranked r ON r.type = s.type AND r.hour = s.hour
WHERE abs(s.z) > 2 AND r.rank <= 5

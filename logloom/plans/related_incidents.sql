WITH errors AS (
  SELECT '' AS kind, '' AS source, time_bucket(INTERVAL 15 MINUTE, timestamp) AS quarter FROM access_logs WHERE status >= 400
  UNION ALL SELECT 'system', source, time_bucket(INTERVAL 15 MINUTE, timestamp) FROM system_logs WHERE level = 'error'
), span AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, min(timestamp)) AS low, time_bucket(INTERVAL 15 MINUTE, max(timestamp)) AS high
  FROM (SELECT timestamp FROM access_logs UNION ALL SELECT timestamp FROM system_logs)
), grid AS (
  SELECT kind, source, quarter FROM (SELECT DISTINCT kind, source FROM errors),
         (SELECT unnest(generate_series(low, high, INTERVAL 15 MINUTE)) AS quarter FROM span)
), counts AS (
  SELECT g.kind, g.source, g.quarter, count(e.quarter) AS n
  FROM grid g LEFT JOIN errors e ON g.kind = e.kind AND g.source = e.source AND g.quarter = e.quarter
  GROUP BY ALL
), bad AS (
  SELECT *, quarter - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY kind, source ORDER BY quarter) AS run
  FROM (SELECT *, avg(n) OVER s + 2 * stddev_samp(n) OVER s AS top FROM counts WINDOW s AS (PARTITION BY kind, source))
  WHERE n > top
), incidents AS (
  SELECT kind, source, min(quarter) AS started, max(quarter) + INTERVAL 15 MINUTE AS ended, CAST(sum(n) AS BIGINT) AS errors
  FROM bad GROUP BY kind, source, run
)
SELECT w.started AS web_started, w.ended AS web_ended, w.errors AS web_errors, s.source, s.started AS source_started,
       s.ended AS source_ended, s.errors AS source_errors,
       CAST(date_diff('minute', greatest(w.started, s.started), least(w.ended, s.ended)) AS BIGINT) AS shared_minutes
FROM incidents w JOIN incidents s ON w.kind = '' AND s.kind = 'system' AND w.started < s.ended AND s.started < w.ended

-- The four detectors with their defaults, duplicates kept.
(WITH agg AS (
  SELECT CAST(floor(epoch(timestamp) / 3600) AS BIGINT) * 3600 AS b, count(*)::BIGINT AS n
  FROM access_logs GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(b) FROM agg), (SELECT max(b) FROM agg), 3600)) AS b),
s AS (SELECT grid.b, coalesce(agg.n, 0)::BIGINT AS value FROM grid LEFT JOIN agg USING (b)),
st AS (SELECT avg(value) AS m, stddev_samp(value) AS sd, count(*) AS n FROM s),
z AS (SELECT b, value, CASE WHEN n < 2 THEN NULL WHEN sd = 0 THEN 0.0 ELSE (value - m) / sd END AS z FROM s, st)
SELECT 'traffic_spike' AS type, to_timestamp(b) AS timestamp, CAST(NULL AS VARCHAR) AS ip, value,
       round(z, 2) AS z_score,
       printf('Traffic spike: %d requests (z=%.2f)', value, round(z, 2)) AS description
FROM z WHERE abs(z) > 2.0)
UNION ALL
(WITH agg AS (
  SELECT CAST(floor(epoch(timestamp) / 3600) AS BIGINT) * 3600 AS b,
         count(*) FILTER (WHERE status >= 400)::BIGINT AS n
  FROM access_logs GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(b) FROM agg), (SELECT max(b) FROM agg), 3600)) AS b),
s AS (SELECT grid.b, coalesce(agg.n, 0)::BIGINT AS value FROM grid LEFT JOIN agg USING (b)),
st AS (SELECT avg(value) AS m, stddev_samp(value) AS sd, count(*) AS n FROM s),
z AS (SELECT b, value, CASE WHEN n < 2 THEN NULL WHEN sd = 0 THEN 0.0 ELSE (value - m) / sd END AS z FROM s, st)
SELECT 'error_spike' AS type, to_timestamp(b) AS timestamp, CAST(NULL AS VARCHAR) AS ip, value,
       round(z, 2) AS z_score,
       printf('Error spike: %d errors (z=%.2f)', value, round(z, 2)) AS description
FROM z WHERE abs(z) > 2.0)
UNION ALL
(WITH s AS (SELECT ip, count(*)::BIGINT AS value FROM access_logs GROUP BY ip),
st AS (SELECT avg(value) AS m, stddev_samp(value) AS sd, count(*) AS n FROM s),
z AS (SELECT ip, value, CASE WHEN n < 2 THEN NULL WHEN sd = 0 THEN 0.0 ELSE (value - m) / sd END AS z FROM s, st)
SELECT 'suspicious_ip' AS type, CAST(NULL AS TIMESTAMPTZ) AS timestamp, ip, value,
       round(z, 2) AS z_score,
       printf('Suspicious IP %s: %d requests (z=%.2f)', ip, value, round(z, 2)) AS description
FROM z WHERE z > 2.0 AND value >= 100)
UNION ALL
(WITH agg AS (
  SELECT CAST(floor(epoch(timestamp) / 3600) AS BIGINT) * 3600 AS b, count(*)::BIGINT AS n
  FROM system_logs WHERE level = 'error' GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(b) FROM agg), (SELECT max(b) FROM agg), 3600)) AS b),
s AS (SELECT grid.b, coalesce(agg.n, 0)::BIGINT AS value FROM grid LEFT JOIN agg USING (b)),
st AS (SELECT avg(value) AS m, stddev_samp(value) AS sd, count(*) AS n FROM s),
z AS (SELECT b, value, CASE WHEN n < 2 THEN NULL WHEN sd = 0 THEN 0.0 ELSE (value - m) / sd END AS z FROM s, st)
SELECT 'syslog_error_spike' AS type, to_timestamp(b) AS timestamp, CAST(NULL AS VARCHAR) AS ip, value,
       round(z, 2) AS z_score,
       printf('System error spike: %d errors (z=%.2f)', value, round(z, 2)) AS description
FROM z WHERE abs(z) > 2.0)

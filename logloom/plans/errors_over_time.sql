-- Events of level exactly 'error' per hourly bucket, from the first to the last error.
WITH agg AS (
  SELECT CAST(floor(epoch(timestamp) / 3600) AS BIGINT) * 3600 AS b, count(*)::BIGINT AS n
  FROM system_logs WHERE level = 'error' GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(b) FROM agg), (SELECT max(b) FROM agg), 3600)) AS b)
SELECT to_timestamp(grid.b) AS timestamp, coalesce(agg.n, 0)::BIGINT AS count
FROM grid LEFT JOIN agg USING (b)
ORDER BY 1

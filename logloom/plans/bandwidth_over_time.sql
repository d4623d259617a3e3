-- Response bytes per hourly bucket, 0 for empty hours.
WITH agg AS (
  SELECT CAST(floor(epoch(timestamp) / 3600) AS BIGINT) * 3600 AS b, sum(size) AS bytes
  FROM access_logs GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(b) FROM agg), (SELECT max(b) FROM agg), 3600)) AS b)
SELECT to_timestamp(grid.b) AS timestamp, CAST(coalesce(agg.bytes, 0) AS BIGINT) AS bytes
FROM grid LEFT JOIN agg USING (b)
ORDER BY 1

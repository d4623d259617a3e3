-- Share of requests with status 400 or above per hourly bucket, 0 for empty hours.
WITH agg AS (
  SELECT CAST(floor(epoch(timestamp) / 3600) AS BIGINT) * 3600 AS b,
         count(*) AS n, count(*) FILTER (WHERE status >= 400) AS e
  FROM access_logs GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(b) FROM agg), (SELECT max(b) FROM agg), 3600)) AS b)
SELECT to_timestamp(grid.b) AS timestamp,
       CASE WHEN coalesce(agg.n, 0) = 0 THEN 0.0 ELSE agg.e / agg.n END AS error_rate
FROM grid LEFT JOIN agg USING (b)
ORDER BY 1

-- Every hourly request bucket, empty ones included, with its z against all buckets.
WITH agg AS (
  SELECT CAST(floor(epoch(timestamp) / 3600) AS BIGINT) * 3600 AS b, count(*)::BIGINT AS n
  FROM access_logs GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(b) FROM agg), (SELECT max(b) FROM agg), 3600)) AS b),
s AS (SELECT grid.b, coalesce(agg.n, 0)::BIGINT AS count FROM grid LEFT JOIN agg USING (b)),
st AS (SELECT avg(count) AS m, stddev_samp(count) AS sd, count(*) AS n FROM s)
SELECT to_timestamp(b) AS timestamp, count,
       CASE WHEN n < 2 THEN NULL WHEN sd = 0 THEN 0.0 ELSE (count - m) / sd END AS z_score
FROM s, st
ORDER BY 1

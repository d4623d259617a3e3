-- Requests per Monday-Sunday week (UTC), labelled by the Sunday at 00:00, empty weeks as 0.
WITH d AS (SELECT CAST(floor(epoch(timestamp) / 86400) AS BIGINT) AS day FROM access_logs),
agg AS (
  -- 1970-01-05 (day 4) was a Monday: weeks are the 7-day blocks counted from it.
  SELECT ((day - 4) - (((day - 4) % 7) + 7) % 7) + 4 + 6 AS sunday, count(*)::BIGINT AS n
  FROM d GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(sunday) FROM agg), (SELECT max(sunday) FROM agg), 7)) AS sunday)
SELECT to_timestamp(grid.sunday * 86400) AS timestamp, coalesce(agg.n, 0)::BIGINT AS count
FROM grid LEFT JOIN agg USING (sunday)
ORDER BY 1

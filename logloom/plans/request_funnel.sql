WITH marked AS (
  SELECT *, CASE WHEN timestamp <= lag(timestamp) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM access_logs
  WINDOW w AS (PARTITION BY ip ORDER BY timestamp, id)
), hits AS (
  SELECT ip, sum(starts) OVER (PARTITION BY ip ORDER BY timestamp, id) AS visit, timestamp, id, split_part(path, '?', 1) AS page
  FROM marked
), one AS (
  SELECT ip, visit, min((timestamp, id)) AS at FROM hits WHERE page = '/catalog' GROUP BY ip, visit
), two AS (
  SELECT ip, visit, min((timestamp, id)) AS at FROM hits JOIN one USING (ip, visit)
  WHERE page = '/cart' AND (timestamp, id) > one.at GROUP BY ip, visit
), three AS (
  SELECT ip, visit, min((timestamp, id)) AS at FROM hits JOIN two USING (ip, visit)
  WHERE page = '/checkout' AND (timestamp, id) > two.at GROUP BY ip, visit
), four AS (
  SELECT ip, visit, min((timestamp, id)) AS at FROM hits JOIN three USING (ip, visit)
  WHERE page = '/checkout/confirm' AND (timestamp, id) > three.at GROUP BY ip, visit
)
SELECT 1 AS step, '/catalog' AS page, count(*) AS visits, count(DISTINCT ip) AS clients FROM one
UNION ALL SELECT 2, '/cart', count(*), count(DISTINCT ip) FROM two
UNION ALL SELECT 3, '/checkout', count(*), count(DISTINCT ip) FROM three
UNION ALL SELECT 4, '/checkout/confirm', count(*), count(DISTINCT ip) FROM four

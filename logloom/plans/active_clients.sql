WITH seen AS (
  SELECT DISTINCT ip, CAST(timestamp AS DATE) AS day FROM access_logs
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen
), firsts AS (
  SELECT ip, min(day) AS day FROM seen GROUP BY ip
)
SELECT day, (SELECT count(*) FROM seen s WHERE s.day = d.day) AS clients,
       (SELECT count(DISTINCT ip) FROM seen s WHERE s.day BETWEEN d.day - 6 AND d.day) AS clients_7d,
       (SELECT count(DISTINCT ip) FROM seen s WHERE s.day BETWEEN d.day - 27 AND d.day) AS clients_28d,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_clients
FROM days d

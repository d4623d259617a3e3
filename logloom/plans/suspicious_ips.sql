-- Clients with z > 2 (one-sided) and at least 100 requests; statistics over all clients.
WITH s AS (SELECT ip, count(*)::BIGINT AS value FROM access_logs GROUP BY ip),
st AS (SELECT avg(value) AS m, stddev_samp(value) AS sd, count(*) AS n FROM s),
z AS (SELECT ip, value, CASE WHEN n < 2 THEN NULL WHEN sd = 0 THEN 0.0 ELSE (value - m) / sd END AS z FROM s, st)
SELECT 'suspicious_ip' AS type, CAST(NULL AS TIMESTAMPTZ) AS timestamp, ip, value,
       round(z, 2) AS z_score,
       printf('Suspicious IP %s: %d requests (z=%.2f)', ip, value, round(z, 2)) AS description
FROM z WHERE z > 2.0 AND value >= 100

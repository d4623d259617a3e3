-- Request count per client text and its z against all clients.
WITH s AS (SELECT ip, count(*)::BIGINT AS count FROM access_logs GROUP BY ip),
     st AS (SELECT avg(count) AS m, stddev_samp(count) AS sd, count(*) AS n FROM s)
SELECT ip, count,
       CASE WHEN n < 2 THEN NULL WHEN sd = 0 THEN 0.0 ELSE (count - m) / sd END AS z_score
FROM s, st

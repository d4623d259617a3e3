WITH seen AS (
  SELECT translate(hostname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, timestamp AS last_seen
  FROM system_logs WHERE hostname IS NOT NULL
), stretches AS (
  SELECT host, last_seen, lead(last_seen) OVER (PARTITION BY host ORDER BY last_seen) AS back FROM seen
), lasting AS (
  SELECT *, epoch_us(coalesce(back, (SELECT max(timestamp) FROM system_logs))) - epoch_us(last_seen) AS micros FROM stretches
)
SELECT host, last_seen, back, micros // 1000000 AS seconds FROM lasting WHERE micros > 86400000000

-- One row over all stored requests: count, distinct clients, time extremes, bytes.
SELECT count(*)::BIGINT AS total,
       count(DISTINCT ip)::BIGINT AS unique_ips,
       min(timestamp) AS first_entry,
       max(timestamp) AS last_entry,
       CAST(sum(size) AS BIGINT) AS total_bytes
FROM access_logs

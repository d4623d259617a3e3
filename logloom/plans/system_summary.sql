-- One row over all stored system events: count, distinct sources and hosts, time extremes.
SELECT count(*)::BIGINT AS total,
       count(DISTINCT source)::BIGINT AS unique_sources,
       count(DISTINCT hostname)::BIGINT AS unique_hosts,
       min(timestamp) AS first_entry,
       max(timestamp) AS last_entry
FROM system_logs

SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS events,
       count(*) FILTER (WHERE level = 'error') AS errors, count(DISTINCT source) AS sources,
       count(DISTINCT hostname) AS hosts, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       min(message) AS example
FROM system_logs
GROUP BY 1

-- Row counts of both stored tables.
SELECT (SELECT count(*) FROM access_logs)::BIGINT AS access_entries,
       (SELECT count(*) FROM system_logs)::BIGINT AS system_entries

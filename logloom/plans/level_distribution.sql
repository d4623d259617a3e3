-- System events per level text, busiest first.
SELECT level, count(*)::BIGINT AS count FROM system_logs GROUP BY level ORDER BY count DESC, level

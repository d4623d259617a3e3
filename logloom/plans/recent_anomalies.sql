-- The 50 latest stored findings, ties by larger id first.
SELECT * FROM anomalies ORDER BY detected_at DESC, id DESC LIMIT 50

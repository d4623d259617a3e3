-- Without bounds the range scope is the whole table.
SELECT * FROM access_logs

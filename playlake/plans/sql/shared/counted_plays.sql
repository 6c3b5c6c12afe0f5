-- The rows that the statistics count.
SELECT * FROM plays

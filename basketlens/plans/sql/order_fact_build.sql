-- The line-level purchase fact.
SELECT * FROM fact

-- The analysis-ready customer table.
SELECT * FROM ready

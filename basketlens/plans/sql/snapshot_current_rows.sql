-- One current snapshot row per customer.
SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at) FROM current_rows

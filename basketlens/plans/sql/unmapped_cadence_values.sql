-- Frequency labels without a cadence mapping.
SELECT frequency_of_purchases AS frequency_label, count(*) AS rows
FROM current_rows
WHERE frequency_of_purchases IS NULL
   OR frequency_of_purchases NOT IN ('Weekly', 'Bi-Weekly', 'Fortnightly', 'Monthly',
                                     'Every 3 Months', 'Quarterly', 'Annually')
GROUP BY frequency_of_purchases

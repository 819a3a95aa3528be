-- Snapshot revenue per known season in calendar order.
SELECT season,
       CASE season WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3
                   WHEN 'Winter' THEN 4 END AS season_order,
       CAST(sum(purchase_amount) AS BIGINT) AS revenue
FROM ready WHERE season IN ('Spring', 'Summer', 'Fall', 'Winter')
GROUP BY season

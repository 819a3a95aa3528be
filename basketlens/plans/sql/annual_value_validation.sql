-- Estimates against the orders of the latest year; ranks are means over equal values.
WITH year_lines AS (SELECT * FROM unique_lines WHERE ordered_at > (SELECT max(ordered_at) FROM order_lines) - INTERVAL 365 DAY),
observed AS (SELECT customer_id, count(DISTINCT order_id) AS orders, coalesce(sum(purchase_amount), 0) AS value FROM year_lines GROUP BY customer_id),
customers AS (
    SELECT r.purchase_frequency_days AS days, r.purchases_per_year, CAST(r.est_annual_value AS DOUBLE) AS est, coalesce(o.orders, 0) AS orders,
           CAST(coalesce(o.value, 0) AS DOUBLE) AS value
    FROM ready r LEFT JOIN observed o USING (customer_id) WHERE r.est_annual_value IS NOT NULL AND r.customer_id <> 99999999
),
grouped AS (SELECT * FROM customers UNION ALL SELECT * REPLACE (NULL AS days) FROM customers),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY days ORDER BY est) + (count(*) OVER (PARTITION BY days, est) - 1) / 2 AS est_rank,
           rank() OVER (PARTITION BY days ORDER BY value) + (count(*) OVER (PARTITION BY days, value) - 1) / 2 AS value_rank
    FROM grouped
)
SELECT days AS purchase_frequency_days, count(*) AS customers, avg(CAST(purchases_per_year AS DOUBLE)) AS stated_orders,
       avg(orders) AS observed_orders, avg(est) AS est_annual_value, avg(value) AS observed_annual_value,
       CASE WHEN min(est) < max(est) AND min(value) < max(value) THEN corr(est_rank, value_rank) END AS rank_correlation
FROM ranked GROUP BY days

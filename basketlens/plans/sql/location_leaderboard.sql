-- Ten locations by revenue with gapped ranks.
SELECT location, orders, revenue, avg_order_value, revenue_rank FROM (
    SELECT location, count(*) AS orders, CAST(sum(purchase_amount) AS BIGINT) AS revenue,
           CAST(sign(sum(purchase_amount))
                * ((200 * abs(CAST(sum(purchase_amount) AS HUGEINT)) + count(purchase_amount))
                   // (2 * count(purchase_amount))) / 100.0 AS DECIMAL(10,2)) AS avg_order_value,
           CAST(rank() OVER (ORDER BY sum(purchase_amount) DESC NULLS LAST) AS INTEGER)
               AS revenue_rank
    FROM fact GROUP BY location
)
ORDER BY revenue_rank, location NULLS LAST
LIMIT 10

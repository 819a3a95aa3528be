-- Orders, revenue, mean order, mean rating and annual value per category;
-- means rounded half away from zero from exact integer sums.
SELECT category,
       count(*) AS orders,
       CAST(sum(purchase_amount) AS BIGINT) AS revenue,
       CAST(sign(sum(purchase_amount))
            * ((200 * abs(CAST(sum(purchase_amount) AS HUGEINT)) + count(purchase_amount))
               // (2 * count(purchase_amount))) / 100.0 AS DECIMAL(10,2)) AS avg_order_value,
       CAST(sign(sum(round(review_rating * 100)))
            * ((2 * abs(CAST(sum(round(review_rating * 100)) AS HUGEINT)) + count(review_rating))
               // (2 * count(review_rating))) / 100.0 AS DECIMAL(4,2)) AS avg_rating,
       CAST(sum(est_annual_value) AS DECIMAL(20,2)) AS est_annual_value
FROM fact
GROUP BY category

-- Each segment's share of annual value, distinct customers and revenue.
SELECT segment,
       CAST(sum(est_annual_value) AS DOUBLE)
           / (SELECT CAST(sum(est_annual_value) AS DOUBLE) FROM fact) AS annual_value_share,
       count(DISTINCT customer_id) / (SELECT count(DISTINCT customer_id) FROM fact)
           AS customer_share,
       sum(purchase_amount) / (SELECT sum(purchase_amount) FROM fact) AS revenue_share
FROM fact GROUP BY segment

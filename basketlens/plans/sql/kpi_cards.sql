-- Headline dashboard cards over all fact lines.
SELECT CAST(sum(purchase_amount) AS BIGINT) AS total_revenue,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       sum(purchase_amount) / count(*) AS avg_order_value,
       CAST(sum(est_annual_value) AS DECIMAL(20,2)) AS est_annual_value,
       CAST(sum(est_annual_value) AS DOUBLE) / count(DISTINCT customer_id) AS avg_annual_value,
       avg(CAST(purchases_per_year AS DOUBLE)) AS avg_purchases_per_year,
       avg(review_rating) AS avg_review_rating,
       count(DISTINCT CASE WHEN is_subscriber THEN customer_id END)
           / count(DISTINCT customer_id) AS subscriber_rate,
       (count(*) FILTER (WHERE received_discount)) / count(*) AS discount_rate,
       sum(purchase_amount) / count(DISTINCT customer_id) AS revenue_per_customer,
       (count(*) FILTER (WHERE review_rating_imputed)) / count(*) AS imputed_rating_share,
       avg(CASE WHEN NOT review_rating_imputed THEN review_rating END) AS avg_rating_observed
FROM fact

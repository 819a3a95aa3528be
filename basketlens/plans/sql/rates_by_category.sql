-- Subscriber and discount rates per category.
SELECT category,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT CASE WHEN is_subscriber THEN customer_id END) AS subscribers,
       count(DISTINCT CASE WHEN is_subscriber THEN customer_id END)
           / count(DISTINCT customer_id) AS subscriber_rate,
       count(*) AS lines,
       count(*) FILTER (WHERE received_discount) AS discounted_lines,
       (count(*) FILTER (WHERE received_discount)) / count(*) AS discount_rate
FROM fact GROUP BY category

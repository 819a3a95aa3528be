-- Cards for each single slicer value; a measure's own filter replaces the selection on its column.
WITH sliced AS (
    UNPIVOT (SELECT *, struct_pack(v := CAST(category AS VARCHAR)) AS s_category, struct_pack(v := CAST(season AS VARCHAR)) AS s_season, struct_pack(v := CAST(segment AS VARCHAR)) AS s_segment, struct_pack(v := CAST(age_band AS VARCHAR)) AS s_age_band, struct_pack(v := CAST(is_subscriber AS VARCHAR)) AS s_is_subscriber, struct_pack(v := CAST(received_discount AS VARCHAR)) AS s_received_discount, struct_pack(v := CAST(review_rating_imputed AS VARCHAR)) AS s_review_rating_imputed FROM fact)
    ON s_category AS 'category', s_season AS 'season', s_segment AS 'segment', s_age_band AS 'age_band', s_is_subscriber AS 'is_subscriber', s_received_discount AS 'received_discount', s_review_rating_imputed AS 'review_rating_imputed' INTO NAME slicer VALUE member
)
SELECT slicer, member.v AS value, CAST(sum(purchase_amount) AS BIGINT) AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       CASE slicer WHEN 'is_subscriber' THEN (SELECT count(DISTINCT customer_id) FROM fact WHERE is_subscriber)
            ELSE count(DISTINCT customer_id) FILTER (WHERE is_subscriber) END / count(DISTINCT customer_id) AS subscriber_rate,
       CASE slicer WHEN 'received_discount' THEN (SELECT count(*) FROM fact WHERE received_discount)
            ELSE count(*) FILTER (WHERE received_discount) END / count(*) AS discount_rate,
       CASE slicer WHEN 'review_rating_imputed' THEN (SELECT count(*) FROM fact WHERE review_rating_imputed)
            ELSE count(*) FILTER (WHERE review_rating_imputed) END AS imputed_ratings,
       CASE slicer WHEN 'review_rating_imputed' THEN (SELECT avg(review_rating) FROM fact WHERE NOT review_rating_imputed)
            ELSE avg(review_rating) FILTER (WHERE NOT review_rating_imputed) END AS avg_rating_observed,
       CASE slicer WHEN 'segment' THEN (SELECT count(DISTINCT customer_id) FROM fact WHERE segment = 'High-value regulars')
            ELSE count(DISTINCT customer_id) FILTER (WHERE segment = 'High-value regulars') END AS high_value_customers
FROM sliced GROUP BY slicer, member.v

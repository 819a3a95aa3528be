-- Shared stages: the current snapshot row per customer, the analysis-ready
-- customers and the line-level purchase fact, stated in SQL.
current_rows AS (
    SELECT customer_id, age, gender, item_purchased, category, purchase_amount, location,
           size, color, season, review_rating, subscription_status, shipping_type,
           discount_applied, promo_code_used, previous_purchases, payment_method,
           frequency_of_purchases, extract_id, extracted_at
    FROM shopper_extract
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY extracted_at DESC, extract_id DESC, source_row DESC) = 1
),
clean_current AS (
    SELECT * REPLACE (CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END
                      AS review_rating)
    FROM current_rows
),
snapshot_medians AS (
    SELECT category, median(review_rating) AS med
    FROM clean_current
    WHERE category IS NOT NULL AND review_rating IS NOT NULL
    GROUP BY category
),
derived AS (
    SELECT c.*,
           c.review_rating IS NULL AND m.med IS NOT NULL AS review_rating_imputed,
           coalesce(c.review_rating, m.med) AS filled_rating,
           CASE WHEN c.age > 17 AND c.age <= 24 THEN '18-24'
                WHEN c.age > 24 AND c.age <= 34 THEN '25-34'
                WHEN c.age > 34 AND c.age <= 44 THEN '35-44'
                WHEN c.age > 44 AND c.age <= 54 THEN '45-54'
                WHEN c.age > 54 AND c.age <= 64 THEN '55-64'
                WHEN c.age > 64 AND c.age <= 120 THEN '65+' END AS age_band,
           CASE WHEN c.previous_purchases > -1 AND c.previous_purchases <= 10 THEN 'New'
                WHEN c.previous_purchases > 10 AND c.previous_purchases <= 25 THEN 'Developing'
                WHEN c.previous_purchases > 25 AND c.previous_purchases <= 40 THEN 'Established'
                WHEN c.previous_purchases > 40 THEN 'Loyal' END AS loyalty_tier,
           CASE c.frequency_of_purchases
                WHEN 'Weekly' THEN 7 WHEN 'Bi-Weekly' THEN 14 WHEN 'Fortnightly' THEN 14
                WHEN 'Monthly' THEN 30 WHEN 'Every 3 Months' THEN 90 WHEN 'Quarterly' THEN 90
                WHEN 'Annually' THEN 365 END AS purchase_frequency_days
    FROM clean_current c LEFT JOIN snapshot_medians m ON c.category = m.category
),
ready AS (
    SELECT customer_id, age, age_band, gender, location, category, item_purchased, size,
           color, season, purchase_amount,
           CAST(filled_rating AS DECIMAL(3,2)) AS review_rating, review_rating_imputed,
           subscription_status, coalesce(subscription_status = 'Yes', false) AS is_subscriber,
           shipping_type, discount_applied,
           coalesce(discount_applied = 'Yes', false) AS received_discount, payment_method,
           previous_purchases, loyalty_tier, frequency_of_purchases,
           CAST(purchase_frequency_days AS INTEGER) AS purchase_frequency_days,
           CAST(round_even(365.0 / purchase_frequency_days, 2) AS DECIMAL(6,2))
               AS purchases_per_year,
           CAST(CAST(purchase_amount AS DECIMAL(18,0))
                * CAST(round_even(365.0 / purchase_frequency_days, 2) AS DECIMAL(6,2))
                AS DECIMAL(18,2)) AS est_annual_value
    FROM derived
    WHERE age_band IS NOT NULL AND purchase_frequency_days IS NOT NULL
      AND filled_rating IS NOT NULL
),
unique_lines AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
),
joined_lines AS (
    SELECT l.line_id, l.order_id, l.customer_id, l.item_purchased, l.category, l.location,
           l.season, l.purchase_amount,
           CASE WHEN isnan(l.review_rating) THEN NULL ELSE l.review_rating END AS rating,
           coalesce(l.discount_applied = 'Yes', false) AS received_discount,
           r.is_subscriber, r.age_band, r.gender, r.loyalty_tier, r.previous_purchases,
           r.purchases_per_year, r.purchase_frequency_days
    FROM unique_lines l JOIN ready r ON l.customer_id = r.customer_id
),
line_medians AS (
    SELECT category, median(rating) AS med
    FROM joined_lines WHERE category IS NOT NULL AND rating IS NOT NULL
    GROUP BY category
),
fact AS (
    SELECT j.line_id, j.order_id, j.customer_id, j.item_purchased, j.category, j.location,
           j.season, j.purchase_amount,
           coalesce(j.rating, m.med) AS review_rating,
           j.rating IS NULL AND m.med IS NOT NULL AS review_rating_imputed,
           j.received_discount, j.is_subscriber, j.age_band, j.gender, j.loyalty_tier,
           j.previous_purchases, j.purchases_per_year,
           CASE WHEN j.purchase_frequency_days <= 14 THEN 'High-value regulars'
                ELSE 'Steady mid-tier' END AS segment,
           CAST(CAST(j.purchase_amount AS DECIMAL(18,0)) * j.purchases_per_year
                AS DECIMAL(18,2)) AS est_annual_value
    FROM joined_lines j LEFT JOIN line_medians m ON j.category = m.category
)

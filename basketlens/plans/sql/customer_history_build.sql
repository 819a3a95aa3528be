-- Versions of customers: islands of equal attributes among snapshots in time order.
WITH in_time AS (
    SELECT customer_id, extracted_at, age, gender, subscription_status, previous_purchases, frequency_of_purchases
    FROM shopper_extract
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY extract_id DESC, source_row DESC) = 1
),
flagged AS (
    SELECT *, row_number() OVER w = 1
              OR lag(age) OVER w IS DISTINCT FROM age OR lag(gender) OVER w IS DISTINCT FROM gender
              OR lag(subscription_status) OVER w IS DISTINCT FROM subscription_status
              OR lag(previous_purchases) OVER w IS DISTINCT FROM previous_purchases
              OR lag(frequency_of_purchases) OVER w IS DISTINCT FROM frequency_of_purchases AS starts
    FROM in_time WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
)
SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version, age, gender, subscription_status, previous_purchases,
       frequency_of_purchases, timezone('UTC', extracted_at) AS valid_from,
       timezone('UTC', lead(extracted_at) OVER v) AS valid_to,
       lead(extracted_at) OVER v IS NULL AS is_current
FROM flagged WHERE starts WINDOW v AS (PARTITION BY customer_id ORDER BY extracted_at)

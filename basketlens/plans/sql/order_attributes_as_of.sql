-- Each order line with its customer's last snapshot taken no later than the order, and that snapshot's version.
WITH in_time AS (
    SELECT customer_id, extracted_at, age, gender, subscription_status, previous_purchases, frequency_of_purchases
    FROM shopper_extract
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY extract_id DESC, source_row DESC) = 1
),
states AS (
    SELECT *, row(age, gender, subscription_status, previous_purchases, frequency_of_purchases)::VARCHAR AS state FROM in_time
),
numbered AS (
    SELECT *, CAST(sum(CASE WHEN changed THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS INTEGER) AS version
    FROM (SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY extracted_at) IS DISTINCT FROM state AS changed FROM states)
)
SELECT l.line_id, l.order_id, l.customer_id, timezone('UTC', l.ordered_at) AS ordered_at, l.purchase_amount, n.version, n.age, n.gender, n.subscription_status,
       n.previous_purchases, n.frequency_of_purchases
FROM unique_lines l ASOF LEFT JOIN numbered n ON l.customer_id = n.customer_id AND l.ordered_at >= n.extracted_at

-- Spend in the 90 days before and after a snapshot, by subscription at the snapshot before it and at it.
WITH in_time AS (
    SELECT customer_id, extracted_at, coalesce(subscription_status = 'Yes', false) AS subscribes
    FROM shopper_extract
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY extract_id DESC, source_row DESC) = 1
),
cases AS (
    SELECT customer_id, extracted_at AS t, subscribes AS is_subscriber,
           lag(subscribes) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS was_subscriber
    FROM in_time WHERE customer_id <> 99999999
),
spend AS (
    SELECT c.was_subscriber, c.is_subscriber, c.customer_id, c.t,
           coalesce(sum(l.purchase_amount) FILTER (WHERE l.ordered_at >= c.t - INTERVAL 90 DAY AND l.ordered_at < c.t), 0) AS before,
           coalesce(sum(l.purchase_amount) FILTER (WHERE l.ordered_at >= c.t AND l.ordered_at < c.t + INTERVAL 90 DAY), 0) AS after
    FROM cases c LEFT JOIN unique_lines l ON l.customer_id = c.customer_id
    WHERE c.was_subscriber IS NOT NULL AND c.t - INTERVAL 90 DAY >= (SELECT min(ordered_at) FROM order_lines)
      AND c.t + INTERVAL 90 DAY <= (SELECT max(ordered_at) FROM order_lines)
    GROUP BY ALL
),
means AS (
    SELECT was_subscriber, is_subscriber, count(*) AS cases, avg(before) AS mean_before, avg(after) AS mean_after,
           avg(after) - avg(before) AS change
    FROM spend GROUP BY ALL
)
SELECT m.*, m.change - s.change AS effect
FROM means m LEFT JOIN means s ON s.was_subscriber = m.was_subscriber AND s.is_subscriber = s.was_subscriber

-- Time since each customer's last fact line, against the customer's own cadence.
WITH latest AS (SELECT max(ordered_at) AS moment FROM order_lines)
SELECT f.customer_id, timezone('UTC', max(l.ordered_at)) AS last_ordered_at,
       CAST(floor(epoch((SELECT moment FROM latest) - max(l.ordered_at)) / 86400) AS INTEGER) AS days_since_last, r.purchase_frequency_days,
       (SELECT moment FROM latest) > max(l.ordered_at) + to_days(r.purchase_frequency_days) AS is_overdue
FROM fact f JOIN unique_lines l USING (line_id) JOIN ready r ON r.customer_id = f.customer_id
GROUP BY f.customer_id, r.purchase_frequency_days

-- Spend in the 180 days after the start of the test, odd customer numbers against even ones.
WITH spend AS (
    SELECT customer_id, customer_id % 2 <> 0 AS discount,
           coalesce(sum(purchase_amount) FILTER (WHERE moment >= TIMESTAMP '2026-07-01' - INTERVAL 180 DAY AND moment < TIMESTAMP '2026-07-01'), 0)::DOUBLE AS b,
           coalesce(sum(purchase_amount) FILTER (WHERE moment >= TIMESTAMP '2026-07-01' AND moment < TIMESTAMP '2026-07-01' + INTERVAL 180 DAY), 0)::DOUBLE AS a
    FROM (SELECT *, timezone('UTC', ordered_at) AS moment FROM unique_lines WHERE customer_id <> 99999999)
    GROUP BY customer_id HAVING min(moment) < TIMESTAMP '2026-07-01'
),
fitted AS (SELECT coalesce(regr_slope(a, b), 0) AS slope, avg(b) AS mean_b FROM spend),
long AS (
    SELECT 'unadjusted' AS method, discount, a AS y FROM spend
    UNION ALL SELECT 'adjusted', discount, a - slope * (b - mean_b) FROM spend CROSS JOIN fitted
),
arms AS (
    SELECT method, count(*) FILTER (WHERE discount) AS d, count(*) FILTER (WHERE NOT discount) AS h,
           avg(y) FILTER (WHERE discount) - avg(y) FILTER (WHERE NOT discount) AS effect,
           sqrt(var_samp(y) FILTER (WHERE discount) / d + var_samp(y) FILTER (WHERE NOT discount) / h) AS se
    FROM long GROUP BY method
),
delta AS (SELECT avg(sign(x.a - z.a)) AS v FROM spend x JOIN spend z ON x.discount AND NOT z.discount)
SELECT method, d AS discount_customers, h AS holdout_customers, effect, se AS standard_error, effect - 1.96 * se AS ci_low,
       effect + 1.96 * se AS ci_high, v AS cliffs_delta
FROM arms CROSS JOIN delta

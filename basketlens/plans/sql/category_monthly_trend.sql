-- Lines and revenue of the fact per category and month, against the calendar month just before.
WITH monthly AS (
    SELECT f.category, date_trunc('month', timezone('UTC', l.ordered_at)) AS month_start, count(*) AS lines,
           CAST(sum(f.purchase_amount) AS BIGINT) AS revenue
    FROM fact f JOIN unique_lines l USING (line_id) GROUP BY ALL
)
SELECT m.category, m.month_start, m.lines, m.revenue, m.lines - b.lines AS lines_change, m.revenue - b.revenue AS revenue_change,
       (m.revenue - b.revenue) / nullif(b.revenue, 0) AS revenue_change_rate
FROM monthly m LEFT JOIN monthly b ON b.category IS NOT DISTINCT FROM m.category AND b.month_start = m.month_start - INTERVAL 1 MONTH

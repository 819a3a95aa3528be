-- Pairs of different items that share an order.
WITH baskets AS (SELECT DISTINCT order_id, item_purchased AS item FROM order_lines WHERE item_purchased IS NOT NULL),
counts AS (SELECT item, count(*) AS n FROM baskets GROUP BY item),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets)
SELECT a.item, b.item AS with_item, count(*) AS orders_both, count(*) / any_value(t.n) AS support, count(*) / any_value(x.n) AS confidence,
       count(*) / any_value(x.n) / (any_value(y.n) / any_value(t.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item <> b.item JOIN counts x ON x.item = a.item JOIN counts y ON y.item = b.item
     CROSS JOIN total t
GROUP BY a.item, b.item

-- Dense revenue rank of item names.
SELECT item_purchased, CAST(sum(purchase_amount) AS BIGINT) AS revenue,
       CAST(dense_rank() OVER (ORDER BY sum(purchase_amount) DESC NULLS LAST) AS INTEGER)
           AS item_rank
FROM fact WHERE item_purchased IS NOT NULL GROUP BY item_purchased

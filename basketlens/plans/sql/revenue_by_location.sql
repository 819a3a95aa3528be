-- Revenue per ship-to location.
SELECT location, CAST(sum(purchase_amount) AS BIGINT) AS revenue FROM fact GROUP BY location

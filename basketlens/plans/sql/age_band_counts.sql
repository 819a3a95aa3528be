-- Customers per fixed age band, empty bands included.
SELECT b.age_band, b.band_order, coalesce(count(r.customer_id), 0) AS customers
FROM (VALUES ('18-24', 1), ('25-34', 2), ('35-44', 3), ('45-54', 4), ('55-64', 5), ('65+', 6))
     AS b(age_band, band_order)
LEFT JOIN ready r ON r.age_band = b.age_band
GROUP BY b.age_band, b.band_order

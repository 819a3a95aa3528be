"""A shop small enough to check every report by hand: four customers, ten order lines.

Customers 1 to 4 are ready for analysis.  Customer 5 has an unknown cadence and
is set aside.  Their cadences give these yearly rates: weekly 52.14, monthly 12.17,
quarterly 4.06, annually 1.00.
"""

from __future__ import annotations

import os
from datetime import datetime

SNAPSHOT = ("customer_id long, age int, gender string, item_purchased string, category string, purchase_amount long, location string, "
            "size string, color string, season string, review_rating double, subscription_status string, shipping_type string, "
            "discount_applied string, promo_code_used string, previous_purchases int, payment_method string, frequency_of_purchases string, "
            "extract_id long, source_row long, extracted_at timestamp")
LINE = ("line_id long, order_id long, customer_id long, item_purchased string, category string, purchase_amount long, location string, "
        "size string, color string, season string, review_rating double, discount_applied string, promo_code_used string, "
        "shipping_type string, payment_method string, ordered_at timestamp, received_at timestamp")

JULY, AUGUST = datetime(2025, 7, 1), datetime(2025, 8, 1)
SNAPSHOTS = [
    # An older snapshot of customer 1, which the later one replaces, delivered twice.
    (1, 19, "Male", "Cap", "Accessories", 99, "Ohio", "S", "Red", "Fall", 1.0, "No", "Air", "No", "No", 4, "Card", "Annually", 1, 1, JULY),
    (1, 19, "Male", "Cap", "Accessories", 99, "Ohio", "S", "Red", "Fall", 1.0, "No", "Air", "No", "No", 4, "Card", "Annually", 1, 1, JULY),
    (1, 20, "Male", "Beanie", "Accessories", 50, "Texas", "S", "Red", "Winter", 4.0, "Yes", "Air", "Yes", "Yes", 5, "Card", "Weekly", 2, 1, AUGUST),
    (2, 30, "Female", "Boots", "Footwear", 80, "Ohio", "M", "Blue", "Fall", None, "No", "Air", "No", "No", 15, "Cash", "Monthly", 2, 2, AUGUST),
    (3, 40, "Male", "Boots", "Footwear", 20, "Texas", "L", "Red", "Fall", 3.0, "No", "Sea", "Yes", "Yes", 30, "Card", "Quarterly", 2, 3, AUGUST),
    (4, 70, "Female", "Scarf", "Accessories", 100, None, "S", "Red", "Spring", 5.0, "Yes", "Air", "No", "No", 45, "Card", "Annually", 2, 4, AUGUST),
    (5, 50, "Male", "Boots", "Footwear", 60, "Utah", "S", "Red", "Fall", 2.0, "No", "Air", "No", "Yes", 0, "Card", "Daily", 2, 5, AUGUST),
]


def _line(line, order, customer, item, category, amount, place, rating, discount):
    at = datetime(2025, 9, order)
    return line, order, customer, item, category, amount, place, "S", "Red", "Fall", rating, discount, discount, "Air", "Card", at, at


LINES = [
    _line(1, 1, 1, "Beanie", "Accessories", 10, "Texas", 4.0, "Yes"), _line(2, 1, 1, "Boots", "Footwear", 90, "Texas", 2.0, "No"),
    _line(3, 2, 1, "Beanie", "Accessories", 20, "Ohio", None, "Yes"), _line(4, 3, 2, "Boots", "Footwear", 70, "Ohio", 4.0, "No"),
    _line(5, 4, 3, "Scarf", "Accessories", 30, None, 2.0, "No"), _line(6, 5, 4, "Boots", "Footwear", 80, "Texas", 3.0, "Yes"),
    _line(6, 5, 4, "Boots", "Footwear", 80, "Texas", 3.0, "Yes"),                                   # delivered twice
    _line(7, 6, 5, "Boots", "Footwear", 500, "Utah", 1.0, "No"),                                     # customer set aside
    _line(8, 7, None, "Boots", "Footwear", 500, "Utah", 1.0, "No"), _line(9, 8, 77, "Cap", "Hats", 500, "Utah", 1.0, "No"),  # no such customer
]


def write_shop(spark, folder: str) -> str:
    for name, rows, schema in (("shopper_extract", SNAPSHOTS, SNAPSHOT), ("order_lines", LINES, LINE)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

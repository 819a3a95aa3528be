"""Business vocabularies and the column expressions that apply them.

The label lists below are the domain's fixed vocabularies: age bands,
loyalty tiers, cadence labels with their day counts, seasons, segment names
and raw CSV headers.  They are stated once here so every job uses the same
spelling and order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed age bands: (label, lower bound exclusive, upper bound inclusive).
AGE_BANDS = [
    ("18-24", 17, 24),
    ("25-34", 24, 34),
    ("35-44", 34, 44),
    ("45-54", 44, 54),
    ("55-64", 54, 64),
    ("65+", 64, 120),
]

# Loyalty tiers on previous purchases: (label, lower exclusive, upper inclusive).
LOYALTY_TIERS = [
    ("New", -1, 10),
    ("Developing", 10, 25),
    ("Established", 25, 40),
    ("Loyal", 40, None),
]

# Purchase cadence labels and the days between purchases they stand for.
CADENCE_DAYS = [
    ("Weekly", 7),
    ("Bi-Weekly", 14),
    ("Fortnightly", 14),
    ("Monthly", 30),
    ("Every 3 Months", 90),
    ("Quarterly", 90),
    ("Annually", 365),
]

# Seasons in calendar order.
SEASONS = ["Spring", "Summer", "Fall", "Winter"]

# Segment names in order of falling mean annual value.
SEGMENT_NAMES = [
    "High-value regulars",
    "Steady mid-tier",
    "Occasional buyers",
    "Low-frequency / dormant",
    "Long-tail",
    "Marginal",
]
HIGH_VALUE = SEGMENT_NAMES[0]
MID_TIER = SEGMENT_NAMES[1]

# Age quartile band labels, youngest first.
AGE_QUARTILE_LABELS = ["Young Adult", "Adult", "Middle-aged", "Senior"]

# The 18 human-readable headers of a raw snapshot CSV, in delivery order,
# with the snake-case column each one becomes.
SNAPSHOT_HEADERS = [
    ("Customer ID", "customer_id"),
    ("Age", "age"),
    ("Gender", "gender"),
    ("Item Purchased", "item_purchased"),
    ("Category", "category"),
    ("Purchase Amount (USD)", "purchase_amount"),
    ("Location", "location"),
    ("Size", "size"),
    ("Color", "color"),
    ("Season", "season"),
    ("Review Rating", "review_rating"),
    ("Subscription Status", "subscription_status"),
    ("Shipping Type", "shipping_type"),
    ("Discount Applied", "discount_applied"),
    ("Promo Code Used", "promo_code_used"),
    ("Previous Purchases", "previous_purchases"),
    ("Payment Method", "payment_method"),
    ("Frequency of Purchases", "frequency_of_purchases"),
]


def right_closed_band(col: Column, bands) -> Column:
    """Label ``col`` by right-closed intervals ``(lo, hi]``; null outside.

    ``hi`` may be None for an open upper end.  Null input gives null.
    """
    expr = None
    for label, lo, hi in bands:
        cond = col > F.lit(lo)
        if hi is not None:
            cond = cond & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def age_band(col: Column) -> Column:
    return right_closed_band(col, AGE_BANDS)


def loyalty_tier(col: Column) -> Column:
    return right_closed_band(col, LOYALTY_TIERS)


def ordinal(col: Column, labels, default=None) -> Column:
    """1-based position of ``col`` in ``labels`` (exact text), else ``default``."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), col).cast("int")
    out = F.when(pos > 0, pos)
    if default is not None:
        out = out.otherwise(F.lit(default))
    return out


def cadence_days(col: Column) -> Column:
    """Days between purchases for a cadence label (exact text); null if unmapped."""
    mapping = F.create_map(*[x for label, days in CADENCE_DAYS for x in (F.lit(label), F.lit(days))])
    return F.try_element_at(mapping, col).cast("int")


def is_yes(col: Column) -> Column:
    """True only for the exact text 'Yes'; null and any variant give false."""
    return col.eqNullSafe(F.lit("Yes"))


def segment_by_cadence(days: Column) -> Column:
    """Rule-based two-way segment: frequent buyers (every 14 days or less) lead."""
    return F.when(days <= 14, F.lit(HIGH_VALUE)).otherwise(F.lit(MID_TIER))


def segment_id_by_cadence(days: Column) -> Column:
    return F.when(days <= 14, F.lit(0)).otherwise(F.lit(1)).cast("int")

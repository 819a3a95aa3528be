"""Numeric column helpers: the two rounding rules, safe ratios and p-values.

Two rounding conventions coexist in the reports:

* Notebook-style outputs round a floating value half to even at a number of
  decimals (``57.025`` becomes ``57.02``).  ``rint`` on the scaled value does
  exactly that for doubles.
* Warehouse-style reports round an exact ratio half away from zero
  (``57.025`` becomes ``57.03``).  Those are computed with integer arithmetic
  on exact sums so that no floating error can move a value across a halfway
  point, whatever the row count.

The p-values use Apache Commons Math, which ships with Spark, through
``try_reflect``; the statistics themselves are aggregated on Spark first, so
reflection runs once per aggregated row only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, scale: int) -> Column:
    """Round a double half to even at ``scale`` decimals (returns double)."""
    factor = float(10 ** scale)
    return F.rint(col.cast("double") * F.lit(factor)) / F.lit(factor)


def half_even_decimal(col: Column, precision: int, scale: int) -> Column:
    """Round half to even and store as ``decimal(precision, scale)``."""
    return round_half_even(col, scale).cast(f"decimal({precision},{scale})")


def ratio_half_up(num: Column, den: Column, scale: int, precision: int = 20,
                  multiplier: int = 1) -> Column:
    """``multiplier * num / den`` rounded half away from zero at ``scale``.

    ``num`` and ``den`` must be exact integers (counts or sums of whole
    numbers, possibly scaled).  The result is null when ``den`` is 0 or null.
    The arithmetic runs on ``decimal(38,0)`` so that large sums cannot
    overflow and no binary fraction is involved.
    """
    n = num.cast("decimal(38,0)") * F.lit(multiplier * 10 ** scale).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    q = F.call_function("div", (F.abs(n) * two + d).cast("decimal(38,0)"),
                        (d * two).cast("decimal(38,0)")).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    out = signed.cast("decimal(38,0)") / F.lit(10 ** scale)
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(
        out.cast(f"decimal({precision},{scale})"))


def scaled_sum(col: Column, scale: int) -> Column:
    """Exact sum of ``col * 10**scale`` as an integer decimal.

    Used to average values that carry at most ``scale`` decimals (ratings,
    money) without a floating sum.
    """
    return F.sum(F.round(col.cast("decimal(38,6)") * F.lit(10 ** scale), 0)
                 .cast("decimal(38,0)"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def nan_to_null(col: Column) -> Column:
    """Treat NaN as missing, the way the source tools do."""
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def erfc(col: Column) -> Column:
    """Complementary error function of a double column."""
    return _reflect_1("Erf", "erfc", col)


def _reflect_1(cls: str, method: str, col: Column) -> Column:
    return F.call_function(
        "try_reflect",
        F.lit(f"org.apache.commons.math3.special.{cls}"),
        F.lit(method),
        col.cast("double"),
    ).cast("double")


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Upper regularized incomplete gamma function Q(a, x)."""
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        a.cast("double"),
        x.cast("double"),
    ).cast("double")


def chi2_upper_tail(chi2: Column, dof: Column) -> Column:
    """P(X >= chi2) for a chi-square variable with ``dof`` degrees of freedom.

    1 when ``chi2`` is 0 or ``dof`` is 0, as for an uninformative table.
    """
    return (F.when((dof <= 0) | (chi2 <= 0), F.lit(1.0))
            .otherwise(regularized_gamma_q(dof.cast("double") / 2.0, chi2 / 2.0)))


def two_sided_normal_p(z: Column) -> Column:
    """Two-sided normal p-value ``min(1, erfc(z / sqrt 2))`` with p = 1 for z <= 0."""
    return (F.when(z.isNull(), F.lit(None).cast("double"))
            .when(z <= 0, F.lit(1.0))
            .otherwise(F.least(F.lit(1.0), _reflect_1("Erf", "erfc", z / F.sqrt(F.lit(2.0))))))


def mean_half_up(col: Column, in_scale: int, out_scale: int, precision: int = 20) -> Column:
    """Mean of ``col`` (values with at most ``in_scale`` decimals, nulls ignored)
    rounded half away from zero at ``out_scale``, computed from exact sums."""
    return ratio_half_up(scaled_sum(col, in_scale),
                         F.count(col) * F.lit(10 ** in_scale), out_scale, precision)


def pct_half_up(num: Column, den: Column, scale: int, precision: int = 5) -> Column:
    """``100 * num / den`` rounded half away from zero; ``num``/``den`` exact integers."""
    return ratio_half_up(num, den, scale, precision, multiplier=100)


def double_half_up(col: Column, scale: int, precision: int = 20) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(col.cast("double"), scale).cast(f"decimal({precision},{scale})")

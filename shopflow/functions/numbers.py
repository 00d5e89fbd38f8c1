"""Numeric column helpers: cent rounding, price tiers and currency labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tiers: right-closed intervals (lower, upper] and their labels. Prices
# at or below 0 and above 999 get no tier.
PRICE_TIERS = (
    (0.0, 20.0, "Budget"),
    (20.0, 50.0, "Mid"),
    (50.0, 100.0, "Premium"),
    (100.0, 999.0, "Luxury"),
)

# A product is high rated from this rating on.
HIGH_RATING = 4.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(col: Column | str) -> Column:
    """Cast to double and turn NaN into null."""
    c = _col(col).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def round_cents(col: Column | str) -> Column:
    """Round a price to cents: x*100 to the nearest integer, ties to even, / 100.

    NaN becomes null. ``F.round`` and ``F.bround`` work on the decimal text of
    the double and give 1.02 for 1.015; ``rint`` works on the binary value.
    """
    return F.rint(nan_to_null(col) * 100.0) / 100.0


def cents(col: Column | str) -> Column:
    """Whole cents of an already rounded price, as a long (exact for sums)."""
    return F.rint(_col(col) * 100.0).cast("long")


def price_tier(col: Column | str, tiers=PRICE_TIERS) -> Column:
    """Tier label of a rounded price, or null outside every tier."""
    c = _col(col)
    expr = None
    for lower, upper, label in tiers:
        cond = (c > F.lit(lower)) & (c <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def high_rated(rate: Column | str, threshold: float = HIGH_RATING) -> Column:
    """Whether a rating reaches the threshold; false when the rating is missing."""
    return F.coalesce(nan_to_null(rate) >= F.lit(threshold), F.lit(False))


def currency_label(col: Column | str) -> Column:
    """Dollar text with two decimals, e.g. ``$1234.50`` and ``$-3.10``.

    ``format_number`` rounds the double's exact binary value half to even
    (2.675 gives 2.67, as the double lies below 2.675); its thousands
    separators are removed. Null stays null.
    """
    c = _col(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("$"), F.regexp_replace(F.format_number(c, 2), ",", ""))
    )


def mean_from_cents(cent_sum: Column, count: Column) -> Column:
    """Mean price from an exact cent sum and a count; null when count is 0."""
    return F.when(count > 0, cent_sum.cast("double") / count.cast("double") / 100.0)

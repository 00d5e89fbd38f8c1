"""Product cleaning: flatten the rating, normalise text, round prices, dedup.

Each function is a lazy ``DataFrame -> DataFrame`` transform. Only the
keep-first dedup shuffles (on ``id``); the rest are projections that stay in
one whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import high_rated, nan_to_null, price_tier, round_cents
from ..functions.text import strip_lower, strip_space
from ..functions.times import load_stamp

POSITION = "src_pos"


def flatten_rating(df: DataFrame) -> DataFrame:
    """Replace the nested ``rating`` by ``rating_rate`` and ``rating_count``.

    Values are copied as they are (a NaN rate stays NaN); both are null when the
    struct is null. The new columns go last.
    """
    return df.withColumns(
        {"rating_rate": F.col("rating.rate"), "rating_count": F.col("rating.count")}
    ).drop("rating")


def high_rated_flag(df: DataFrame, position: str = POSITION) -> DataFrame:
    """Per row: position, id, the rating (NaN made null) and the >= 4.0 flag."""
    rate = nan_to_null(F.col("rating.rate"))
    return df.select(
        position, "id", rate.alias("rating_rate"), high_rated(rate).alias("high_rated")
    )


def round_price(df: DataFrame, position: str = POSITION) -> DataFrame:
    """Per row: position, id and the price rounded to cents (ties to even)."""
    return df.select(position, "id", round_cents("price").alias("price"))


def price_tiers(df: DataFrame, position: str = POSITION) -> DataFrame:
    """Per row: position, id, rounded price and its tier (rounding comes first)."""
    price = round_cents("price")
    return df.select(position, "id", price.alias("price"), price_tier(price).alias("price_tier"))


def normalize_product_text(df: DataFrame, position: str = POSITION) -> DataFrame:
    """Per row: position, id, stripped title and stripped, lower-cased category."""
    return df.select(
        position,
        "id",
        strip_space("title").alias("title"),
        strip_lower("category").alias("category"),
    )


def _order_cols(order: str | list[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def keep_first(
    df: DataFrame, key: str | list[str] = "id", order: str | list[str] = POSITION
) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value.

    Rows sharing the order value are identical copies, so the choice is unique
    and does not depend on how the input is split. ``row_number() == 1`` lets
    Spark trim each partition to one row per key before the shuffle
    (``WindowGroupLimit``), so a hot key costs no more than a cold one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in _order_cols(order)])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def keep_last(
    df: DataFrame, key: str | list[str] = "id", order: str | list[str] = POSITION
) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` value (latest delivery)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in _order_cols(order)])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def clean_products(
    df: DataFrame,
    loaded_at: dt.datetime | str | None = None,
    position: str | list[str] | None = POSITION,
) -> DataFrame:
    """Clean raw product records.

    One row per id (the first delivered, by ``position``); title stripped;
    category stripped and lower-cased; price rounded to cents with NaN made
    null; the rating flattened with a NaN rate made null; then the price tier,
    the high-rated flag and one load time for the whole run. Columns that are
    not part of the raw schema pass through after ``image``; the position
    column is dropped.

    Without a position column the rows are ranked by all their columns, which
    keeps the result repeatable.
    """
    order = [] if position is None else _order_cols(position)
    if not order or any(c not in df.columns for c in order):
        order = ["_order"]
        df = df.withColumn("_order", F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    first = keep_first(df, "id", order)
    price = round_cents("price")
    rate = nan_to_null(F.col("rating.rate"))
    extras = [c for c in first.columns if c not in _RAW_PRODUCT_COLUMNS and c not in order]
    return first.select(
        "id",
        strip_space("title").alias("title"),
        price.alias("price"),
        "description",
        strip_lower("category").alias("category"),
        "image",
        *extras,
        rate.alias("rating_rate"),
        F.col("rating.count").alias("rating_count"),
        price_tier(price).alias("price_tier"),
        high_rated(rate).alias("high_rated"),
        load_stamp(loaded_at).alias("loaded_at"),
    )


_RAW_PRODUCT_COLUMNS = ("id", "title", "price", "description", "category", "image", "rating")

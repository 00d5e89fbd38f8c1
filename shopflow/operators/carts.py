"""Cart documents to line items, and the latest version of each cart.

Unnesting is a generator inside one projection (``explode``/``posexplode``):
no shuffle. Empty and null item lists produce no line item; a product listed
twice produces two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import load_stamp, parse_utc_instant
from .products import POSITION, keep_last


def whole_quantity(col) -> F.Column:
    """Truncate a quantity toward zero to a long; a missing quantity fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.isNull(), F.raise_error(F.lit("cart item without quantity")).cast("long")
    ).otherwise(c.cast("double").cast("long"))


def explode_cart_items(df: DataFrame, position: str = POSITION) -> DataFrame:
    """One row per list element with renamed ids; date and quantity left raw."""
    items = df.select(
        position,
        F.col("id").alias("cart_id"),
        F.col("userId").alias("user_id"),
        "date",
        F.posexplode("products").alias("item_index", "item"),
    )
    return items.select(
        position,
        "item_index",
        "cart_id",
        "user_id",
        "date",
        F.col("item.productId").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
    )


def cart_casts(df: DataFrame, position: str = POSITION) -> DataFrame:
    """One row per list element: position, index, UTC instant and whole quantity."""
    items = df.select(
        position,
        parse_utc_instant("date").alias("date"),
        F.posexplode("products").alias("item_index", "item"),
    )
    return items.select(
        position,
        "item_index",
        "date",
        whole_quantity(F.col("item.quantity")).alias("quantity"),
    )


def cart_line_items(df: DataFrame, loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Unnest cart documents into clean line items.

    ``cart_id``, ``user_id`` and ``product_id`` are the renamed ids; ``date`` is
    the ISO-8601 text read as a UTC instant (other text fails the job);
    ``quantity`` is truncated toward zero; ``loaded_at`` is the run's stamp.
    Nothing is deduplicated: repeated deliveries give their items again. The
    date is parsed once per cart, before the unnest.
    """
    items = df.select(
        F.col("id").alias("cart_id"),
        F.col("userId").alias("user_id"),
        parse_utc_instant("date").alias("date"),
        F.explode("products").alias("item"),
    )
    return items.select(
        "cart_id",
        "user_id",
        "date",
        F.col("item.productId").alias("product_id"),
        whole_quantity(F.col("item.quantity")).alias("quantity"),
        load_stamp(loaded_at).alias("loaded_at"),
    )


def latest_cart_versions(df: DataFrame, position: str = POSITION) -> DataFrame:
    """Per cart id, its most recently delivered row, all columns unchanged.

    A later delivery wins even when its item list is empty or null.
    """
    return keep_last(df, "id", position)

"""Comparing two product runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Classify every product id of two clean runs: added, removed, changed or same.

    ``changed`` means the clean title, price or category differ, a null equal
    only to a null. Both runs are one row per id, so a full outer join on id
    (one shuffle per side, co-partitioned) compares them.
    """
    old = earlier.select(
        "id",
        F.col("title").alias("old_title"),
        F.col("price").alias("old_price"),
        F.col("category").alias("old_category"),
        F.lit(True).alias("in_old"),
    )
    new = current.select(
        "id",
        F.col("title").alias("new_title"),
        F.col("price").alias("new_price"),
        F.col("category").alias("new_category"),
        F.lit(True).alias("in_new"),
    )
    joined = old.join(new, "id", "full_outer")
    same = (
        F.col("old_title").eqNullSafe(F.col("new_title"))
        & F.col("old_price").eqNullSafe(F.col("new_price"))
        & F.col("old_category").eqNullSafe(F.col("new_category"))
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("id", change.alias("change"), "old_price", "new_price").orderBy("id")

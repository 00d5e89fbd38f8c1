"""Customers over time: retention by cohort, and scores against all other customers.

Carts are first reduced to one row per customer and month, or per customer and product,
so an account with very many carts weighs no more than others in what follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import cents
from ..functions.times import parse_utc_instant, utc_day
from .carts import latest_cart_versions, whole_quantity
from .products import POSITION

# Highest score; customers are split into as many equal parts.
SCORES = 5
# Value ranges in which customers are ranked side by side.
RANK_PARTS = 64


def filled_carts(carts: DataFrame, position: str = POSITION) -> DataFrame:
    """The latest state of each cart that lists something, with ``date`` as an instant."""
    latest = latest_cart_versions(carts.select("id", position, "userId", "date", "products"), position)
    return latest.where(F.size("products") > 0).select("userId", parse_utc_instant("date").alias("date"), "products")


def cohort_retention(carts: DataFrame, position: str = POSITION) -> DataFrame:
    """Per month of first cart and later month: users active then, and their share of the cohort."""
    months = filled_carts(carts, position).select("userId", F.trunc(utc_day("date"), "MM").alias("month")).distinct()
    # At most one row per user and month is left here.
    cohort = F.min("month").over(Window.partitionBy("userId"))
    months = months.withColumn("cohort", cohort)
    after = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = months.groupBy("cohort", after.cast("int").alias("months_after")).agg(F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort is active in its first month.
    whole = F.max(F.when(F.col("months_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_users", whole).withColumn("share", F.col("active_users") / F.col("cohort_users"))


def customer_totals(carts: DataFrame, products: DataFrame, position: str = POSITION) -> DataFrame:
    """Per customer with a filled cart: time of the last one, number of carts, and cents spent.

    ``products`` are clean products; items without a product or price add nothing.
    """
    filled = filled_carts(carts, position)
    per_user = filled.groupBy("userId").agg(F.max("date").alias("last_cart"), F.count(F.lit(1)).alias("carts"))
    items = filled.select("userId", F.explode("products").alias("item"))
    units = items.groupBy("userId", F.col("item.productId").alias("product")).agg(
        F.sum(whole_quantity(F.col("item.quantity"))).alias("units")
    )
    prices = products.select(F.col("id").alias("product"), cents("price").alias("cents")).where("cents is not null")
    spent = units.join(prices, "product").groupBy("userId").agg(F.sum(F.col("units") * F.col("cents")).alias("spent"))
    return per_user.join(spent, "userId", "left").select(
        F.col("userId").alias("user_id"), "last_cart", "carts", F.coalesce("spent", F.lit(0)).cast("long").alias("spent_cents")
    )


def _score_limits(customers: DataFrame, values: dict[str, Column]) -> dict[str, list]:
    """For each measure, the least value of the scores 2 to ``SCORES`` (None if no value has it).

    Distinct values are counted, cut into ranges at approximate quantiles, and numbered
    within each range; adding the totals of the ranges before gives exact ranks.
    """
    measures = customers.select(*[v.cast("long").alias(name) for name, v in values.items()])
    cuts = measures.approxQuantile(list(values), [k / RANK_PARTS for k in range(1, RANK_PARTS)], 0.005)
    limits = {}
    for name, edges in zip(values, cuts, strict=True):
        counts = measures.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        reached = [(F.col("value") > int(edge)).cast("int") for edge in sorted(set(edges))]
        counts = counts.withColumn("part", reduce(Column.__add__, reached, F.lit(0)))
        before = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("smaller", F.coalesce(F.sum("n").over(before), F.lit(0)))
        parts = counts.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # RANK_PARTS rows at most
        total, offset = 0, F.lit(0)
        for row in parts:
            offset = F.when(F.col("part") == row.part, total).otherwise(offset)
            total += row.n
        share = SCORES * (F.col("smaller") + offset)
        limits[name] = list(
            counts.agg(*[F.min(F.when(share >= s * total, F.col("value"))).alias(f"s{s}") for s in range(1, SCORES)]).first()
        )
    return limits


def customer_segments(customers: DataFrame) -> DataFrame:
    """Add scores from 1 to 5 for the last cart, the number of carts and the money spent.

    ``customers`` are stored rows of ``customer_totals``, as they are read several times.
    A score is 1 plus the number of whole fifths of all customers with a smaller value,
    so 5 is best and equal values get equal scores.
    """
    values = {
        "recency": F.unix_micros("last_cart"), "frequency": F.col("carts"), "spending": F.col("spent_cents")
    }
    scores = {}
    for name, limits in _score_limits(customers, values).items():
        reached = [(values[name] >= limit).cast("int") for limit in limits if limit is not None]
        scores[name] = reduce(Column.__add__, reached, F.lit(1)).cast("int")
    return customers.withColumns(scores)

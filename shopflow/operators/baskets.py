"""Products that are bought together.

Pairs are made inside each cart's row, so no join brings the members of a cart together
again. A long list is cut into blocks of first members that are spread over tasks, and
pair counts are combined before the shuffle, so best sellers cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .carts import latest_cart_versions
from .products import POSITION

# First members of pairs that one row yields; longer carts are split.
PAIR_BLOCK = 64
# Delivered carts whose pairs one task counts, so that its memory doesn't grow with the table.
CARTS_PER_TASK = 250_000
LEAST_TASKS = 8


def cart_products(carts: DataFrame, position: str = POSITION) -> DataFrame:
    """Each cart's latest list as ``cart_id`` and its distinct product ids in ascending order."""
    latest = latest_cart_versions(carts.select("id", position, "products.productId"), position)
    members = F.array_sort(F.array_distinct(F.array_compact("productId")))
    return latest.select(F.col("id").alias("cart_id"), members.alias("members")).where(F.size("members") > 0)


def _pairs(lists: DataFrame) -> DataFrame:
    """Every pair of members of each list, the smaller first."""
    first = lists.where(F.size("members") > 1).select("cart_id", "members", F.lit(0).alias("block"))
    last_block = F.floor((F.size("members") - 1) / F.lit(PAIR_BLOCK)).cast("int")
    long = F.size("members") > PAIR_BLOCK
    split = first.where(long).withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    blocks = first.where(~long).unionByName(split.repartition("cart_id", "block"))
    start = F.col("block") * PAIR_BLOCK + 1
    # A member's number in the list, and then every later member.
    members = blocks.select("members", F.explode(F.sequence(start, F.least(start + PAIR_BLOCK - 1, F.size("members")))).alias("at"))
    return members.select(
        F.element_at("members", F.col("at")).alias("product_a"),
        F.explode(F.slice("members", F.col("at") + 1, F.size("members"))).alias("product_b"),
    )


def products_bought_together(carts: DataFrame, products: DataFrame, position: str = POSITION) -> DataFrame:
    """Per pair of listed products that share a cart: carts with both and with each, and the lift.

    A cart counts in its latest state and holds a product once, whatever the quantity.
    ``lift`` tells how much more often the pair occurs than if the products were bought
    independently; carts without any listed product are left out of it.
    """
    lists = cart_products(carts, position)
    known = products.select(F.col("id").alias("product")).distinct()
    held = lists.select("cart_id", F.explode("members").alias("product")).join(known, "product", "left_semi")
    per_product = held.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    all_carts = held.select("cart_id").distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    tasks = max(LEAST_TASKS, -(-carts.count() // CARTS_PER_TASK))
    pairs = _pairs(lists.repartition(tasks, "cart_id")).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("carts"))
    # The joins also drop pairs with an unlisted product. They look up one row per product
    # in a hash table, so the many pairs are never sorted.
    for side in ("a", "b"):
        counts = per_product.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"carts_{side}"))
        pairs = pairs.join(counts.hint("shuffle_hash"), f"product_{side}")
    lift = F.col("carts").cast("double") * all_carts / (F.col("carts_a").cast("double") * F.col("carts_b"))
    return pairs.select("product_a", "product_b", "carts", "carts_a", "carts_b", lift.alias("lift"))

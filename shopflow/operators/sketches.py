"""Approximate sales figures from bounded-size summaries.

``approx_units_by_product`` finds the best-selling products without building
exact per-product totals: every partition keeps a Misra-Gries summary of at
most ``k`` counters (weighted by quantity), the summaries are added up per
product and pruned once more. Misra-Gries summaries are mergeable, so the
merged one still underestimates every product by at most ``W / (k + 1)``,
where ``W`` is the total weight. Negative quantities are summarised separately
by their size, so the signed estimate errs by at most ``max(W+, W-) / (k + 1)``.

``approx_distinct_buyers`` counts distinct users per category with mergeable
HyperLogLog sketches built per product and unioned per category; a sketch is
a few kilobytes at most, whatever the number of users.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir

# Counters per summary: estimates err by at most 1/(k+1) of the total weight.
SUMMARY_COUNTERS = 2000
# Products whose units reach this share of all units are reported; the
# estimate error is far below the gap to the limits of 1% and 0.5%.
REPORT_SHARE = 0.0075
# Log2 of the HyperLogLog register count: 2^14 registers, about 0.8% relative
# standard error, far inside a 5% tolerance.
HLL_LG_K = 14

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("sign", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("counter", T.LongType()),
    ]
)


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest counter, keep positives."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _partition_summaries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {1: pd.Series(dtype="int64"), -1: pd.Series(dtype="int64")}
        total = 0
        for batch in batches:
            q = batch["quantity"].astype("int64")
            total += int(q.sum())
            for sign, weight in ((1, q.clip(lower=0)), (-1, (-q).clip(lower=0))):
                sums = weight.groupby(batch["product_id"]).sum()
                sums = sums[sums > 0]
                merged = acc[sign].add(sums, fill_value=0).astype("int64")
                acc[sign] = _prune(merged, k) if len(merged) > 4 * k else merged
        yield pd.DataFrame({"sign": 0, "product_id": pd.array([None], "Int64"), "counter": [total]})
        for sign, counts in acc.items():
            counts = _prune(counts, k)
            if len(counts):
                yield pd.DataFrame(
                    {
                        "sign": sign,
                        "product_id": counts.index.astype("int64"),
                        "counter": counts.to_numpy(dtype="int64"),
                    }
                )

    return summarise


def misra_gries(line_items: DataFrame, k: int = SUMMARY_COUNTERS) -> DataFrame:
    """Merged Misra-Gries summary of units per product: (sign, product_id, counter).

    Per partition the summary holds at most ``k`` counters per sign; the merge
    adds counters per product (a shuffle of at most partitions x k rows) and
    subtracts each sign's (k+1)-th largest sum, found with a distributed top-n.
    One more row, with sign 0 and no product, holds the exact total of units.
    The sums are stored once in the shared folder, so line items are read once.
    """
    spark = line_items.sparkSession
    parts = line_items.select("product_id", "quantity").mapInPandas(
        _partition_summaries(k), _SUMMARY_SCHEMA
    )
    sums = parts.groupBy("sign", "product_id").agg(F.sum("counter").alias("counter"))
    folder = os.path.join(new_work_dir(spark, "summary"), "sums")
    sums.write.parquet(folder)
    merged = spark.read.schema(sums.schema).parquet(folder)
    cuts = []
    for sign in (1, -1):
        top = merged.where(F.col("sign") == sign).orderBy(F.desc("counter")).limit(k + 1)
        cuts.append(
            top.agg(
                F.when(F.count(F.lit(1)) > k, F.min("counter")).otherwise(F.lit(0)).alias("cut")
            ).select(F.lit(sign).alias("sign"), "cut")
        )
    cut = cuts[0].unionByName(cuts[1])
    return (
        merged.join(F.broadcast(cut), "sign", "left")
        .select("sign", "product_id", (F.col("counter") - F.coalesce("cut", F.lit(0))).alias("counter"))
        .where((F.col("counter") > 0) | (F.col("sign") == 0))
    )


def approx_units_by_product(
    line_items: DataFrame, k: int = SUMMARY_COUNTERS, share: float = REPORT_SHARE
) -> DataFrame:
    """Best-selling products with estimated units, from a Misra-Gries summary.

    Reports every product whose estimate reaches ``share`` of the exact total. With ``k`` counters the estimates err by at most
    1/(k+1) of the total, so products with at least 1% of all units are
    always reported and products below 0.5% never are.
    """
    summary = misra_gries(line_items, k)
    est = summary.groupBy("product_id").agg(
        F.sum(F.col("sign") * F.col("counter")).alias("est_units"),
        F.max(F.when(F.col("sign") == 0, F.col("counter"))).alias("total"),
    )
    # The summary holds at most 2k products, so a window over all rows stays small.
    with_total = est.withColumn("total", F.max("total").over(Window.partitionBy()))
    return (
        with_total.where(F.col("product_id").isNotNull())
        .where(F.col("est_units") >= F.col("total") * F.lit(share))
        .select("product_id", F.col("est_units").cast("long").alias("est_units"))
        .orderBy(F.desc("est_units"), "product_id")
    )


def approx_distinct_buyers(
    line_items: DataFrame, products: DataFrame, lg_k: int = HLL_LG_K
) -> DataFrame:
    """Estimated distinct buyers per non-null clean category of matched items.

    Buyers are first sketched per product (HyperLogLog, combined map-side), so
    the join with the product categories sees one sketch per product instead
    of one row per line item; the sketches are then unioned per category.
    """
    sketches = line_items.groupBy("product_id").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch")
    )
    cats = products.select("id", "category").where(F.col("category").isNotNull())
    return (
        sketches.join(cats, sketches["product_id"] == cats["id"], "inner")
        .groupBy("category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_buyers"))
        .select("category", F.col("est_buyers").cast("long").alias("est_buyers"))
        .orderBy("category")
    )


# Executors may lack this package: ship this module's functions and classes
# with each task instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

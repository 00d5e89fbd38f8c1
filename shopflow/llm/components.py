"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared work folder and read back: no lineage, known size."""
    spark = df.sparkSession
    path = os.path.join(new_work_dir(spark, label), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node next to it.

    ``larger``: the neighbours above the node; else the node and those below it.
    Only minima are gathered per node, so a node may have any number of edges.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = edges.join(lowest, "u").select("u", "v", "m")
    if larger:
        pairs = moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        pairs = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            lowest.select("u", F.col("m").alias("v"))
        )
    return pairs.filter("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``u`` and ``v``: every node that is not the smallest of its component, and that smallest.

    ``edges`` has two columns of one orderable type, in any direction; loops and
    repeated edges are ignored, and edges with a null end join nothing.
    """
    a, b = edges.columns
    current = saved(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "edges",
    )
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return current
        state = now
        current = saved(_contract(_contract(current, larger=True), larger=False), "edges")

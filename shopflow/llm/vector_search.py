"""Exact nearest vectors by inner product, from an impact-ordered index.

Vectors are spread over blocks, each with its own index. Within a block the postings
of each dimension are cut into segments of similar value. For a query a segment has an
impact: the most that its dimension can add to a score there, above the dimension's
least. Segments are processed by descending impact, one score at a time for all of
their vectors. Every vector thus has a highest possible score at any moment. When few
vectors can still reach the k-th best exact score seen, these are scored exactly and the
rest is proven out. Each query meets every block; the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Most vectors, and most queries, that meet in one task.
BLOCK_VECTORS = 100_000
BLOCK_QUERIES = 10_000
#: Blocks for tables of a thousand vectors per block and more.
LEAST_BLOCKS = 12
#: Value segments per dimension.
SEGMENTS = 16
#: Steps in which the segments are processed, with a test for a proof after each.
STEPS = 8


class ImpactIndex:
    """The segments of one block of integer vectors (rows of a matrix)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n, self.dims = vectors.shape
        rows, self.low, self.high, self.dim = [], [], [], []
        for d in range(self.dims):
            order = np.argsort(vectors[:, d], kind="stable")
            for part in np.array_split(order, min(SEGMENTS, n)):
                rows.append(part)
                self.low.append(vectors[part[0], d])
                self.high.append(vectors[part[-1], d])
                self.dim.append(d)
        self.rows = rows
        self.sizes = np.array([len(x) for x in rows])
        self.low, self.high, self.dim = map(np.array, (self.low, self.high, self.dim))

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the k best; all others are proven not to be."""
        n = len(self.vectors)
        if n <= 4 * k or not self.dims:
            return np.arange(n)
        weight = query[self.dim]
        most = np.maximum(weight * self.low, weight * self.high).astype(float)
        least = np.full(self.dims, np.inf)
        np.minimum.at(least, self.dim, most)
        impact = most - least[self.dim]
        order = np.argsort(-impact, kind="stable")
        gained, seen = np.zeros(n), np.zeros(n)
        possible = np.arange(n)
        for step in np.array_split(order, STEPS):
            rows = np.concatenate([self.rows[s] for s in step])
            gained += np.bincount(rows, np.repeat(impact[step], self.sizes[step]), n)
            seen += np.bincount(rows, minlength=n)
            # An unseen posting adds no more than the last impact processed.
            bound = least.sum() + gained + (self.dims - seen) * impact[step[-1]]
            leading = np.argpartition(-bound, k - 1)[:k]
            reached = (self.vectors[leading] @ query).min()
            possible = np.flatnonzero(bound >= reached - 0.5)
            if len(possible) <= max(16 * k, n // 50):
                break
        return possible


def _search(k: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["query"].to_numpy(bool)
        ids = cell["id"].to_numpy()[~asks]
        out: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if len(ids) and asks.any():
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            index = ImpactIndex(np.stack(cell["vector"].to_numpy()[~asks])[order].astype(np.int64))
            for query_id, query in zip(cell["id"][asks], cell["vector"][asks], strict=True):
                rows = index.possible(np.asarray(query, np.int64), k + 1)  # one may be the query itself
                rows = rows[ids[rows] != query_id]
                scores = index.vectors[rows] @ np.asarray(query, np.int64)
                best = np.lexsort((ids[rows], -scores))[:k]
                out["query_id"] += [query_id] * len(best)
                out["id"] += ids[rows[best]].tolist()
                out["score"] += scores[best].tolist()
        return pd.DataFrame(out)

    return run


def whole_numbers(vector: Column, factor: int = 256) -> Column:
    """Each component times ``factor``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(F.lit(factor) * x.cast("double")))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each row where ``queries`` holds, the k other rows with the highest inner product.

    ``vector`` holds arrays of whole numbers whose products fit a long. Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller id.
    Null ids, null vectors and vectors with null components take no part; rows that
    repeat an id count once, with the smallest vector; vectors are compared with those
    of their own length. Fewer than k candidates give fewer rows.
    """
    usable = (
        vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("query"))
        .filter("id is not null and vector is not null and forall(vector, x -> x is not null)")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    )
    n, asked = usable.agg(F.count("*"), F.count_if("query")).first()
    blocks = max(-(-n // BLOCK_VECTORS), min(LEAST_BLOCKS, -(-n // 1_000)), 1)
    groups = max(-(-asked // BLOCK_QUERIES), 1)
    own_block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    own_group = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int")

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = usable.select("id", "vector", F.lit(False).alias("query"), own_block.alias("block"), all_of(groups).alias("group"))
    asks = usable.filter("query").select("id", "vector", "query", all_of(blocks).alias("block"), own_group.alias("group"))
    found = (
        rows.unionByName(asks)
        .withColumn("size", F.size("vector"))
        .groupBy("size", "block", "group")
        .applyInPandas(_search(k), "query_id long, id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")

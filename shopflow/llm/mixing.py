"""Mixing sources to target weights by balanced sampling (the cube method).

Each source has a target number of words. The ratio of target to size says how often
each document is taken: its whole part always, and one more time with a probability of
its fraction. The cube method decides these extra copies together. It moves the
probabilities of three documents at a time along the direction that keeps both the
expected words and the expected documents, until one of them is 0 or 1. Chunks of a
source do this side by side and leave two open documents each; these are balanced in
the next round, until one chunk per source is left, where the last two are decided by
the combination nearest to the target.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.components import saved
from shopflow.llm.words import split_words

#: Weights of the sources in order, repeating.
WEIGHTS = (1, 2, 3)
#: Most copies of a document.
MOST_COPIES = 3
#: Documents balanced by one task.
CHUNK = 4_096
SEED = 17


def targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source with its ``size``.

    Sources in order of code points, null last, weigh 1, 2, 3 and so on. They share
    the sum of all sizes by weight; a target stops at three times its source's size,
    and the rest is shared again. A source is full if the level at which the sources
    fill up, words per weight, exceeds its limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(in_order) - 1) % len(WEIGHTS) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("limit", MOST_COPIES * F.col("size") / F.col("weight"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("size").over(everything) - F.coalesce(F.sum(MOST_COPIES * F.col("size")).over(before), F.lit(0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(onward))
    # The level is right from the first source that it doesn't fill; further on it only falls.
    level = F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least(F.col("weight") * level, (MOST_COPIES * F.col("size")).cast("double"))).drop(
        "weight", "limit", "level"
    )


def balance(sizes: list[float], chances: list[float], rng: np.random.Generator) -> list[float]:
    """Move the chances to 0 or 1, all but two at most, keeping both expected totals."""
    chances = list(chances)
    live: list[int] = []
    draws = rng.random(2 * len(sizes) + 2).tolist()
    for k, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        live.append(k)
        while len(live) == 3:
            a, b, c = live
            move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
            if move == (0, 0, 0):
                move = (1.0, -1.0, 0.0)
            # The longest steps forth and back that keep all three within 0 and 1.
            forth = min((1 - chances[i]) / m if m > 0 else -chances[i] / m for i, m in zip(live, move) if m)
            back = min(chances[i] / m if m > 0 else (chances[i] - 1) / m for i, m in zip(live, move) if m)
            step = forth if draws.pop() * (forth + back) < back else -back
            for i, m in zip(live, move):
                chance = chances[i] + step * m
                chances[i] = 0.0 if chance < 1e-9 else 1.0 if chance > 1 - 1e-9 else chance
            live = [i for i in live if 0 < chances[i] < 1]
            if not draws:
                draws = rng.random(1024).tolist()
    return chances


def land(sizes: list[float], chances: list[float]) -> list[float]:
    """Decide the open documents, two at most, by the combination nearest to the expected size."""
    open_ = [k for k, x in enumerate(chances) if 0 < x < 1]
    expected = sum(sizes[k] * chances[k] for k in open_)
    best = min(
        product((0.0, 1.0), repeat=len(open_)),
        key=lambda taken: (abs(sum(sizes[k] * t for k, t in zip(open_, taken)) - expected), taken),
    )
    chances = list(chances)
    for k, taken in zip(open_, best):
        chances[k] = taken
    return chances


def exchange(sizes: list[float], chances: list[float], taken: list[float]) -> list[float]:
    """Swap decided documents until the words taken come as near to the expected ones as swaps bring them.

    Each swap trades a document that was taken for one that was not, or for none; only
    documents whose chance was open take part.
    """
    size, result = np.array([*sizes, 0.0]), np.array([*taken, 0.0])
    open_ = np.array([*(0 < c < 1 for c in chances), True])
    off = float(size[:-1] @ (result[:-1] - chances))
    while abs(off) >= 0.5:
        result[-1] = 1.0  # nothing, as a document of size 0 on either side
        out = np.flatnonzero(open_ & (result == 1))
        into = np.append(np.flatnonzero(open_ & (result == 0)), len(sizes))
        into = into[np.argsort(size[into], kind="stable")]
        near = np.searchsorted(size[into], size[out] - off)
        near = np.stack([np.maximum(near - 1, 0), np.minimum(near, len(into) - 1)])
        rest = np.abs(off - size[out] + size[into[near]])
        side, at = np.unravel_index(np.argmin(rest), rest.shape)
        if rest[side, at] > abs(off) - 1e-6:
            break
        a, b = out[at], into[near[side, at]]
        off += size[b] - size[a]
        result[a], result[b] = 0.0, 1.0
    return result[:-1].tolist()


def _settle(last: bool):
    def run(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(["draw", "id", "size"], na_position="last", ignore_index=True)
        rng = np.random.default_rng([SEED, len(chunk), int(chunk["draw"].iloc[0]) & 0xFFFFFFFF])
        sizes, chances = chunk["size"].astype(float).tolist(), chunk["chance"].tolist()
        balanced = balance(sizes, chances, rng)
        return chunk.assign(chance=exchange(sizes, chances, land(sizes, balanced)) if last else balanced)

    return run


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per row its id, ``size`` in words, ``source_size``, ``target`` of the source and ``copies`` (0 to 3).

    Null texts have size 0. Equal rows are sampled one by one. A run on the same rows
    gives the same copies, however they are partitioned.
    """
    rows = docs.select(
        F.col(id).alias("id"), F.size(split_words(F.col(text))).cast("long").alias("size"), F.col(source).alias("source")
    )
    rows = saved(rows, "sizes")
    aims = targets(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))).select(
        F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", "n"
    )
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    open_rows = (
        rows.join(aims, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumns({"whole": F.floor(ratio + 1e-12).cast("int"), "draw": F.xxhash64("id", "size", F.lit(SEED))})
        .withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
    )
    most = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled, level = [], 0
    while True:
        last = most <= CHUNK
        chunks = F.ceil(F.col("n") / CHUNK)
        chunk = F.lit(0) if last else F.pmod(F.xxhash64("draw", F.lit(level)), chunks)
        done = saved(
            open_rows.withColumn("chunk", chunk.cast("long"))
            .groupBy("source", "chunk")
            .applyInPandas(_settle(last), open_rows.withColumn("chunk", chunk.cast("long")).schema)
            .drop("chunk"),
            "balanced",
        )
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.filter(~is_open))
        if last:
            break
        counts = done.filter(is_open).groupBy("source").agg(F.count("*").alias("m"))
        most = counts.agg(F.max("m")).first()[0] or 0
        open_rows = (
            done.filter(is_open)
            .join(counts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("n", F.col("m"))
            .drop("m", "_source")
        )
        level += 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select(
        F.col("id").alias(id), "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies")
    )


def mixed(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    An id names one document; rows that repeat an id all come as often as its most taken row.
    """
    copies = mix(docs, id, text, source).groupBy(id).agg(F.max("copies").alias("_copies")).withColumnRenamed(id, "_id")
    return (
        docs.join(copies.filter("_copies > 0"), docs[id].eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .drop("_copies", "_id", "_copy")
    )

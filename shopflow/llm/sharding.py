"""Reproducible shuffling and sharding, in built-in Spark expressions only.

Rows get global numbers that depend on their content alone. A Feistel network permutes
the numbers; where it leaves their range, it is applied again (cycle walking). Shard
and slot follow from the permuted number, so any row's place can be computed, and the
sizes of any two shards differ by one row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.words import let, whole_text

SHARDS = 40
ROUNDS = 4
SEED = 2
#: Rows numbered by one task.
ROWS_PER_BUCKET = 50_000
#: Times that the permutation is applied before it fails. Its domain exceeds n rows by
#: 2 * sqrt(n) + 1 at most, so even a second time is rare.
MOST_WALKS = 64


def permuted(number: Column, count: int, seed: int = SEED) -> Column:
    """The place of ``number`` (0 to count - 1) in a pseudo-random permutation of these numbers.

    A number is written as two digits to the base ``side``, and each round adds a hash
    of one digit to the other.
    """
    base = F.lit(math.isqrt(max(count - 1, 0)) + 1).cast("long")

    def once(x: Column) -> Column:
        pair = F.struct(F.floor(x / base).cast("long").alias("a"), F.pmod(x, base).alias("b"))
        mixed = F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)),
            pair,
            lambda p, k: F.struct(
                p["b"].alias("a"),
                F.pmod(p["a"] + F.pmod(F.xxhash64(p["b"], k, F.lit(seed)), base), base).alias("b"),
            ),
        )
        return let(mixed, lambda p: p["a"] * base + p["b"])

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_WALKS)),
        once(number.cast("long")),
        lambda x, _: F.when(x < count, x).otherwise(once(x)),
    )
    return let(walked, lambda x: F.when(x < count, x).otherwise(F.raise_error(F.lit("cycle walking did not end"))))


def numbered(rows: DataFrame, count: int, by: list[str], into: str = "number") -> DataFrame:
    """Number the ``count`` rows from 0 without gaps, by a hash of the columns ``by``.

    Rows are counted per hash bucket; a row's number is the count of all earlier
    buckets plus its place in its own. Rows that are equal in ``by`` get
    neighbouring numbers in any order.
    """
    buckets = max(1, -(-count // ROWS_PER_BUCKET))
    marked = rows.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)))
    sizes = marked.groupBy("_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = Window.partitionBy("_bucket").orderBy(F.xxhash64(*by), *by)
    return (
        marked.join(starts, "_bucket")
        .withColumn(into, F.col("_start") + F.row_number().over(place) - 1)
        .drop("_bucket", "_start")
    )


def assign(docs: DataFrame, shards: int = SHARDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the id, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard).

    ``size`` is the text's UTF-8 bytes plus 16; null texts count as empty. Repeated
    rows are rows of their own. Only the returned columns are shuffled, not the texts.
    """
    content = whole_text(F.col(text))
    rows = docs.select(
        F.col(id).alias("id"),
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
    )
    count = rows.count()
    placed = numbered(rows, count, ["id", "text_crc32", "size"]).withColumn("place", permuted(F.col("number"), count))
    return placed.select(
        F.col("id").alias(id),
        "size",
        "text_crc32",
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )

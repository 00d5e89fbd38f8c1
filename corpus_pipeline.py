"""From raw documents to training tokens: filter, deduplicate, redact, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns rows with the columns of
``documents``; the last returns token ids. ``run`` writes each stage's result to the
shared work folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import byte_pairs, mixing, near_duplicates, private_data, quality
from shopflow.llm.components import saved
from shopflow.session import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    redacted = private_data.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    return mixing.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    # The workers still hold memory of the stages before, so they remember fewer words here.
    encoded = byte_pairs.encode(docs.select("doc_id", "source", "text"), byte_pairs.read_ranks(spark), memory=200_000)
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_private_data),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Corpus jobs of ``(spark, data_dir)`` over ``documents``, ``labels``, ``embeddings``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    alignment,
    byte_pairs,
    language,
    lexical_search,
    mixing,
    near_duplicates,
    private_data,
    quality,
    secrets,
    sharding,
    toxicity,
    url_filter,
    vector_search,
)
from shopflow.llm.components import saved
from shopflow.session import read_table


def _drawn(parts: int, part: int) -> Column:
    """A fixed share of the documents, drawn by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _strict_digest(spans: Column) -> Column:
    return F.sha2(_joined(F.filter(spans, lambda s: s["strict"])).cast("binary"), 256)


def _strict_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["strict"] & (s["kind"] == kind))).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per strict kind, digest of these spans, all spans."""
    found, spans = private_data.find(read_table(spark, data_dir, "documents")), F.col("spans")
    return found.select(
        "doc_id",
        *[_strict_count(spans, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        _strict_digest(spans).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out quarter."""
    docs, held_out = read_table(spark, data_dir, "documents"), _drawn(4, 2)
    model = language.learn(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one, by exact integer inner product."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = read_table(spark, data_dir, "embeddings").filter(finite)
    vectors = vectors.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    found = vector_search.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by examples outside the held-out fifth."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), _drawn(5, 0)
    index = toxicity.learn(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, index).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def token_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; counts and digests of both."""
    ranks = byte_pairs.read_ranks(spark)
    return byte_pairs.roundtrip(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per strict kind, digest of these spans, all spans."""
    found, spans = secrets.find(read_table(spark, data_dir, "documents")), F.col("spans")
    return found.select(
        "doc_id",
        *[_strict_count(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        _strict_digest(spans).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; row counts of shards differ by one at most."""
    placed = sharding.assign(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share the most telling words with each benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)


#: Sites with a fixed verdict; all other pages are judged by the general rules.
SITE_RULES = [
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may stay, by its URL; ``pattern`` names a general rule that decided."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule, general = F.col("rule"), F.col("rule").contains("*")
    return url_filter.judge(pages, SITE_RULES + url_filter.GENERAL_RULES).select(
        "page_id", "host", "path", F.when(~general, rule).alias("rule"), "verdict", F.when(general, rule).alias("pattern")
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common these links are."""
    aligned = alignment.align(read_table(spark, data_dir, "documents"), alignment.read_vocabularies())
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = saved(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return alignment.rate_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )

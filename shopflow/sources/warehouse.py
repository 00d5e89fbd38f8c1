"""Warehouse tables in the Spark catalog: creation, loads, scans and upserts.

The warehouse holds three tables: ``products`` and ``users`` (dimensions) and
``carts`` (line items, the fact). They are Parquet tables with the declared
columns; no key is enforced, as Parquet tables cannot hold one.

Loads replace a table's whole content with ``INSERT OVERWRITE`` semantics,
projected to the declared columns in their order, so a repeated or restarted
load leaves the same table.

Upserts (``merge_*``) keep the table partitioned by a bucket of its key: a
hash bucket, or a range of key values for keys that grow with delivery time
(then a batch of mostly new keys touches only the newest buckets). A batch
writes the new content of the buckets it touches beside the old, as a new
version, and then makes that version current by setting one table property. A
merge that stops midway therefore changes nothing. Each key keeps the delivery
position of its rows, also when it has no rows left, so a batch that is run
again after newer ones doesn't bring old rows back. One merge at a time may
write to a table; read it with ``read_merged``.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from .. import schemas as S
from ..operators.products import keep_last
from ..session import new_work_dir

ENTITIES = ("products", "carts", "users")

# Spark save modes for the three load modes: replace, append and fail if present.
WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# Columns a merged table has besides the declared ones: where a row is stored, the
# delivery position of its key, and whether it only records a key without rows.
BUCKET, VERSION, DELIVERED, EMPTY = "_bucket", "_version", "_delivered", "_empty"
# Hash buckets of a merged table; a batch rewrites only the buckets it touches.
# The count is stored with the table (see suggested_buckets for sizing).
DEFAULT_BUCKETS = 64
BUCKETS_PROPERTY = "shopflow.key_buckets"
RANGE_PROPERTY = "shopflow.key_range"
VERSION_PROPERTY = "shopflow.version"


def table_name(database: str, entity: str) -> str:
    return f"`{database}`.`{entity}`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the database and the three declared warehouse tables if absent."""
    create_database(spark, database)
    for entity in ENTITIES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name(database, entity)} "
            f"({S.ddl(S.warehouse_schema(entity))}) USING parquet"
        )


def conform(df: DataFrame, entity: str) -> DataFrame:
    """Project a clean frame to the declared columns, in table order and types."""
    schema = S.warehouse_schema(entity)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_table(df: DataFrame, database: str, entity: str, conform_columns: bool = True) -> None:
    """Replace a warehouse table's whole content with a clean frame.

    By default the frame is projected to the declared columns (so, for users,
    the password is dropped). With ``conform_columns=False`` the frame is
    written as it is, replacing the table's definition with the frame's.
    """
    table = table_name(database, entity)
    if conform_columns:
        conform(df, entity).write.insertInto(table, overwrite=True)
    else:
        df.write.mode("overwrite").format("parquet").option("overwriteSchema", "true").saveAsTable(table)


def publish_tables(clean: dict[str, DataFrame], database: str) -> None:
    """Replace the content of several warehouse tables together.

    All new content is written first, each table's to a folder of its own. Only then are
    the tables pointed at these folders, which moves no data. A run that stops while it
    writes leaves every table as it was, and a reader that has started keeps its files.
    The folders of earlier runs stay; the owner of the storage removes them.
    """
    spark = next(iter(clean.values())).sparkSession
    create_tables(spark, database)
    written = {}
    for entity, df in clean.items():
        written[entity] = os.path.join(new_work_dir(spark, database), entity)
        conform(df, entity).write.parquet(written[entity])
    for entity, folder in written.items():
        spark.sql(f"ALTER TABLE {table_name(database, entity)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table_name(database, entity))


def load_table(df: DataFrame, table: str, if_exists: str = "replace") -> bool:
    """Write a frame as a catalog table under a load mode: replace, append or fail.

    Returns False when the mode is ``fail`` and the table exists (the write is
    refused and the table is left untouched), True otherwise.
    """
    try:
        df.write.mode(WRITE_MODES[if_exists]).format("parquet").saveAsTable(table)
    except AnalysisException as err:
        if if_exists == "fail" and "already exists" in str(err).lower():
            return False
        raise
    return True


def scan(spark: SparkSession, database: str, entity: str) -> DataFrame:
    """Every row and column of a warehouse table."""
    return spark.table(table_name(database, entity))


def bucket_of(col: str, rule: tuple[str, int]) -> F.Column:
    """Bucket of a key: ``("hash", n)`` or ``("range", keys_per_bucket)``."""
    kind, size = rule
    if kind == "range":
        return F.floor(F.col(col) / F.lit(size)).cast("long")
    return F.pmod(F.xxhash64(F.col(col)), F.lit(size)).cast("long")


def create_bucketed_table(
    spark: SparkSession,
    table: str,
    entity: str | T.StructType,
    buckets: int = DEFAULT_BUCKETS,
    key_range: int | None = None,
) -> None:
    """Create a table (declared, or of a schema) partitioned by a bucket of its key.

    Keys go to ``buckets`` hash buckets, or, with ``key_range``, to buckets of
    that many consecutive key values. The rule is kept as a table property,
    so every merge into the table buckets keys the same way.
    """
    schema = S.warehouse_schema(entity) if isinstance(entity, str) else entity
    ddl = S.ddl(schema)
    prop = (
        f"'{RANGE_PROPERTY}' = '{int(key_range)}'"
        if key_range
        else f"'{BUCKETS_PROPERTY}' = '{int(buckets)}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl}, `{DELIVERED}` bigint, `{EMPTY}` boolean, "
        f"`{BUCKET}` bigint, `{VERSION}` bigint) "
        f"USING parquet PARTITIONED BY (`{BUCKET}`, `{VERSION}`) TBLPROPERTIES ({prop})"
    )


# Target number of rows in one bucket of a merged table.
BUCKET_ROWS = 2_000_000


def suggested_buckets(df: DataFrame, rows_per_bucket: int = BUCKET_ROWS, least: int = 8) -> int:
    """A hash bucket count for a merged table that will hold about ``df``'s rows.

    Counting a Parquet source is answered from the file footers, so this reads
    no data pages.
    """
    rows = df.count()
    return max(least, -(-rows // rows_per_bucket))


def _property(spark: SparkSession, table: str, key: str) -> int | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table} ('{key}')").collect()
    value = rows[0]["value"] if rows else None
    return int(value) if value and value.isdigit() else None


def table_bucket_rule(spark: SparkSession, table: str) -> tuple[str, int]:
    """The bucket rule a bucketed table was created with."""
    width = _property(spark, table, RANGE_PROPERTY)
    if width:
        return ("range", width)
    return ("hash", _property(spark, table, BUCKETS_PROPERTY) or DEFAULT_BUCKETS)


def table_buckets(spark: SparkSession, table: str) -> int:
    """The hash bucket count of a bucketed table."""
    return table_bucket_rule(spark, table)[1]


def suggested_key_range(df: DataFrame, key: str, rows_per_bucket: int = BUCKET_ROWS) -> int:
    """Keys per range bucket so that a bucket holds about ``rows_per_bucket`` rows of ``df``."""
    span = df.agg(
        F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi")
    ).first()
    if span is None or span["lo"] is None:
        return 1
    buckets = max(1, -(-int(span["n"]) // rows_per_bucket))
    return max(1, -(-(int(span["hi"]) - int(span["lo"]) + 1) // buckets))


def _touched_buckets(keys: DataFrame, key: str, rule: tuple[str, int]) -> list[int]:
    """Bucket numbers a batch touches (at most one per table partition)."""
    rows = keys.select(bucket_of(key, rule).alias("b")).distinct().collect()
    return sorted(r["b"] for r in rows)


def _stored_versions(spark: SparkSession, table: str) -> list[tuple[int, int]]:
    """Every stored (bucket, version), finished or not."""
    parts = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [tuple(int(part.split("=")[1]) for part in row[0].split("/")) for row in parts]


def _current_versions(spark: SparkSession, table: str) -> dict[int, int]:
    """The newest finished version of each bucket."""
    finished = _property(spark, table, VERSION_PROPERTY) or 0
    return dict(sorted(x for x in _stored_versions(spark, table) if x[1] <= finished))


def _contents(spark: SparkSession, table: str, current: dict[int, int]) -> DataFrame:
    """Rows of the given bucket versions, chosen by partition columns alone."""
    members: dict[int, list[int]] = {}
    for bucket, version in current.items():
        members.setdefault(version, []).append(bucket)
    chosen = F.lit(False)
    for version, buckets in members.items():
        chosen = chosen | ((F.col(VERSION) == version) & F.col(BUCKET).isin(buckets))
    return spark.table(table).where(chosen)


def _drop_outdated(spark: SparkSession, table: str, current: dict[int, int]) -> None:
    """Drop versions that a newer one has replaced or whose merge never finished."""
    outdated = set(_stored_versions(spark, table)) - set(current.items())
    if outdated:
        parts = ", ".join(f"PARTITION (`{BUCKET}` = {b}, `{VERSION}` = {v})" for b, v in sorted(outdated))
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")


def _make_current(spark: SparkSession, table: str, version: int) -> None:
    """Let readers see a version whose buckets are all written."""
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}')")


def merge_by_key(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    replaced_keys: DataFrame,
    key: str,
    order: str | None = None,
) -> None:
    """Replace the rows of ``replaced_keys`` in a bucketed table with ``rows``.

    ``rows`` has the table's declared columns; ``replaced_keys`` has every key of
    the batch, including keys that now have no row, and the column ``order`` with
    their delivery positions. A key delivered later before keeps its rows. Without
    ``order``, the batch merged last wins. Only the touched buckets are read.
    """
    rule = table_bucket_rule(spark, table)
    touched = set(_touched_buckets(replaced_keys, key, rule))
    if not touched:
        return
    current = _current_versions(spark, table)
    _drop_outdated(spark, table, current)
    # Never the number of an earlier, unfinished merge, whose files may still be there.
    version = max(time.time_ns(), *current.values(), 0) + 1
    position = F.col(order).cast("long") if order else F.lit(version)
    keys = replaced_keys.groupBy(key).agg(F.max(position).alias(DELIVERED))

    stored = _contents(spark, table, {b: v for b, v in current.items() if b in touched}).drop(BUCKET, VERSION)
    known = stored.groupBy(key).agg(F.max(DELIVERED).alias("_known"))
    newer = keys.join(known, key, "left").where(f"_known is null or {DELIVERED} >= _known").drop("_known")
    declared = [c for c in stored.columns if c not in (DELIVERED, EMPTY)]
    arrived = newer.join(rows.select(*declared, F.lit(False).alias(EMPTY)), key, "left")
    merged = stored.join(newer.select(key), key, "left_anti").unionByName(
        arrived.withColumn(EMPTY, F.coalesce(EMPTY, F.lit(True)))
    )
    # Rows of one bucket come together, so that each bucket is written in few files.
    merged = merged.withColumn(BUCKET, bucket_of(key, rule)).hint("rebalance", BUCKET)
    merged = merged.withColumn(VERSION, F.lit(version))
    merged.select(*spark.table(table).columns).write.insertInto(table)
    _make_current(spark, table, version)


def merge_latest(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    key: str,
    order: str,
) -> None:
    """Keep, per key, the row with the largest ``order`` among the table and ``rows``.

    Applying the same rows again, or older rows after newer ones, changes
    nothing, so replays after a failure are harmless.
    """
    merge_by_key(spark, table, keep_last(rows, key, order), rows.select(key, order), key, order)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The declared columns of a merged table, as the last finished merge left it.

    The result stays readable during the next merge, but not after the one that follows.
    """
    df = _contents(spark, table, _current_versions(spark, table))
    return df.where(~F.col(EMPTY)).drop(DELIVERED, EMPTY, BUCKET, VERSION)

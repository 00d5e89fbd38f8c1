"""The job's stages: extract, transform, load, and the direct route.

Staged route:

1. **extract** reads each entity's JSON array responses (files or URLs) with
   its declared raw schema and saves a raw snapshot whose nested cells are
   Python-literal text, keeping each record's source position
   (``src_file``, ``src_index``);
2. **transform** reads raw snapshots, decodes the text cells, cleans the three
   entities with one load time and saves clean snapshots;
3. **load** creates the warehouse tables if absent and replaces their content
   with the clean snapshots, projected to the declared columns.

The direct route cleans the nested source records and replaces the warehouse
tables with no snapshot in between. Both routes give equal tables.

Every stage is one lazy plan per entity ending in one parallel write. Row
counts come from the data itself: Parquet sources and tables answer counts
from their footers, and counts observed on a write are taken in the write's
final stage, where each task's metrics are added exactly once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.carts import cart_line_items
from ..operators.decode import decode_nested
from ..operators.products import clean_products
from ..operators.users import clean_users
from .. import schemas as S
from ..sources import jdbc as J
from ..sources.json_arrays import read_json_arrays
from ..sources.urls import read_url_records
from ..sources import snapshots as SN
from ..sources import warehouse as W

# Source position kept by the extract stage for every record.
EXTRACT_POSITION = ["src_file", "src_index"]
EXTRACT_EXTRA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_index", T.LongType())]
)


def clean_entity(
    entity: str, raw: DataFrame, loaded_at, position: str | list[str] | None
) -> DataFrame:
    """Clean one entity's decoded raw frame."""
    if entity == "products":
        return clean_products(raw, loaded_at, position)
    if entity == "carts":
        return cart_line_items(raw, loaded_at)
    return clean_users(raw, loaded_at, position)


def count_rows(df: DataFrame, **labels: str) -> DataFrame:
    """A one-row frame: the labels as columns, then ``rows``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "rows"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def observed_counts(spark: SparkSession, counts: list[tuple], schema: str) -> DataFrame:
    """A small frame of counts observed during writes."""
    return spark.createDataFrame(counts, schema)


# --- extract ------------------------------------------------------------------

URL_SCHEMES = ("http://", "https://", "file://")


def read_responses(spark: SparkSession, locations: list[str], entity: str) -> DataFrame:
    """An entity's records from JSON array responses: files, folders or URLs.

    URLs are fetched in parallel by the URL source; paths are read as files.
    Either way each record keeps its origin (``src_file``) and its index in
    that response (``src_index``), which together give delivery order.
    """
    schema = S.RAW_SCHEMAS[entity]
    urls = [loc for loc in locations if loc.startswith(URL_SCHEMES)]
    paths = [loc for loc in locations if not loc.startswith(URL_SCHEMES)]
    parts = []
    if paths:
        parts.append(read_json_arrays(spark, paths, schema))
    if urls:
        parts.append(read_url_records(spark, urls, schema).withColumnRenamed("url", "src_file"))
    fields = [f.name for f in schema.fields] + EXTRACT_POSITION
    return union_all([p.select(*fields) for p in parts])


def extract_stage(raw: dict[str, DataFrame], snapshot_dir: str) -> dict[str, int]:
    """Save each entity's raw records as a raw snapshot; rows saved per entity.

    ``raw`` maps an entity to its records as read from the source (for example
    with ``sources.json_arrays.read_json_arrays``), position columns included.
    """
    saved = {}
    for entity, df in raw.items():
        # Raw fields then the position, the order the raw snapshot readers expect.
        columns = [f.name for f in S.RAW_SCHEMAS[entity].fields] + EXTRACT_POSITION
        obs = Observation(f"extract_{entity}")
        SN.write_raw_snapshot(
            df.select(*columns).observe(obs, F.count(F.lit(1)).alias("rows")),
            os.path.join(snapshot_dir, f"raw_{entity}"),
            entity,
        )
        saved[entity] = obs.get["rows"]
    return saved


def read_raw_snapshots(
    spark: SparkSession, snapshot_dir: str, extra: T.StructType = EXTRACT_EXTRA
) -> dict[str, DataFrame]:
    """The raw snapshots of an extract run, decoded."""
    return {
        e: SN.read_raw_snapshot(spark, os.path.join(snapshot_dir, f"raw_{e}"), e, extra)
        for e in W.ENTITIES
    }


# --- transform ----------------------------------------------------------------


def transform_stage(
    raw: dict[str, DataFrame],
    clean_dir: str,
    loaded_at: dt.datetime | str | None = None,
    position: str | list[str] | None = "src_pos",
) -> dict[str, int]:
    """Decode, clean and save clean snapshots; rows saved per entity.

    One load time is fixed for the whole run (now, when none is given).
    """
    loaded_at = loaded_at or dt.datetime.now()
    saved = {}
    for entity, df in raw.items():
        clean = clean_entity(entity, decode_nested(df, entity), loaded_at, position)
        obs = Observation(f"transform_{entity}")
        SN.write_clean_snapshot(
            clean.observe(obs, F.count(F.lit(1)).alias("rows")),
            os.path.join(clean_dir, f"clean_{entity}"),
        )
        saved[entity] = obs.get["rows"]
    return saved


def read_clean_snapshots(spark: SparkSession, clean_dir: str) -> dict[str, DataFrame]:
    return {
        e: SN.read_clean_snapshot(spark, os.path.join(clean_dir, f"clean_{e}"), e)
        for e in W.ENTITIES
    }


# --- load ---------------------------------------------------------------------


def load_stage(
    spark: SparkSession, clean: dict[str, DataFrame], database: str, conform_columns: bool = True
) -> DataFrame:
    """Create the warehouse tables if absent and replace them; rows per table."""
    W.create_tables(spark, database)
    for entity in W.ENTITIES:
        W.replace_table(clean[entity], database, entity, conform_columns)
    return warehouse_counts(spark, database)


def warehouse_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows in each warehouse table, as ``(table_name, rows)``."""
    return union_all(
        [count_rows(W.scan(spark, database, e), table_name=e) for e in W.ENTITIES]
    )


# --- direct route -------------------------------------------------------------


def direct_load(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    database: str,
    loaded_at: dt.datetime | str | None = None,
    position: str | list[str] | None = "src_pos",
    conform_columns: bool = True,
) -> dict[str, int]:
    """Clean nested source records and replace the warehouse tables directly.

    Returns the rows written per entity, observed in each write's final stage.
    A run stopped at any point and started again replaces every table whole, so
    it leaves the same tables with no partial or doubled content.
    """
    loaded_at = loaded_at or dt.datetime.now()
    W.create_tables(spark, database)
    written = {}
    for entity in W.ENTITIES:
        clean = clean_entity(entity, decode_nested(raw[entity], entity), loaded_at, position)
        obs = Observation(f"load_{entity}")
        W.replace_table(
            clean.observe(obs, F.count(F.lit(1)).alias("rows")), database, entity, conform_columns
        )
        written[entity] = obs.get["rows"]
    return written


def stage_row_counts(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    database: str,
    loaded_at: dt.datetime | str | None = None,
    position: str | list[str] | None = "src_pos",
) -> DataFrame:
    """Run the direct route and report rows per stage and entity.

    extract: rows of each source frame; transform: rows the cleaning produced,
    observed on the write; load: rows in the table afterwards. All are counted
    during the run, so later changes of source or table don't show.
    """
    extracted = {e: raw[e].count() for e in W.ENTITIES}
    written = direct_load(spark, raw, database, loaded_at, position)
    loaded = {e: W.scan(spark, database, e).count() for e in W.ENTITIES}
    stages = {"extract": extracted, "transform": written, "load": loaded}
    return observed_counts(
        spark,
        [(stage, e, int(rows[e])) for stage, rows in stages.items() for e in W.ENTITIES],
        "stage string, entity string, rows bigint",
    )


def audit_stamp(clean: dict[str, DataFrame]) -> DataFrame:
    """Per clean table: how many distinct load times it holds, and the time."""
    return union_all(
        [
            df.agg(
                F.countDistinct("loaded_at").alias("distinct_loaded_at"),
                F.max("loaded_at").alias("loaded_at"),
            ).select(F.lit(e).alias("table_name"), "distinct_loaded_at", "loaded_at")
            for e, df in clean.items()
        ]
    )



def staged_run(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    work_dir: str,
    database: str,
    loaded_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Extract, transform and load in turn, with snapshots under ``work_dir``.

    ``raw`` holds each entity's records as read from JSON arrays (with
    ``src_file`` and ``src_index``). Returns the rows of each warehouse table.
    """
    raw_dir = os.path.join(work_dir, "raw")
    clean_dir = os.path.join(work_dir, "clean")
    extract_stage(raw, raw_dir)
    transform_stage(read_raw_snapshots(spark, raw_dir), clean_dir, loaded_at, EXTRACT_POSITION)
    return load_stage(spark, read_clean_snapshots(spark, clean_dir), database)


def load_stage_jdbc(
    clean: dict[str, DataFrame], url: str, properties: dict | None = None, prefix: str = ""
) -> None:
    """Replace the three warehouse tables of a JDBC database with clean frames.

    Each table is projected to its declared columns and its content replaced
    (truncate and insert in batches), keeping the table's definition.
    """
    for entity in W.ENTITIES:
        J.write_table(W.conform(clean[entity], entity), url, prefix + entity, properties=properties)

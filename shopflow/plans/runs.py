"""Jobs that write: snapshots, warehouse loads, merges, quarantine, JDBC.

Each takes ``(spark, data_dir)``, reads whole shop tables from ``data_dir``,
writes under a fresh folder of the session's shared folder (and, for catalog
tables, a fresh database located there), and returns what it wrote, read
back, or a small report about it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..operators import changes as CH
from ..operators import customers as CU
from ..operators import quality as Q
from ..operators import reports as R
from ..operators import sales as SA
from ..operators import sketches as SK
from ..operators.carts import cart_line_items
from ..operators.decode import decode_nested
from ..operators.products import POSITION, clean_products, keep_last
from ..operators.users import clean_users
from ..session import new_work_dir, read_table, unique_name
from ..sources import jdbc as J
from ..sources import snapshots as SN
from ..sources import warehouse as W
from . import etl
from .jobs import RUN_LOADED_AT, _clean_three, shop_carts, shop_products, shop_users

# Load time of the earlier product run in the two-run merge and comparison.
EARLIER_LOADED_AT = "2024-12-01 06:00:00"

# Extra (non-raw) columns the shop tables carry, kept in raw snapshots.
SHOP_EXTRAS = {
    "products": T.StructType([T.StructField("src_pos", T.LongType())]),
    "carts": T.StructType(
        [T.StructField("fetched_at", T.TimestampType()), T.StructField("src_pos", T.LongType())]
    ),
    "users": T.StructType([T.StructField("src_pos", T.LongType())]),
}

SNAPSHOT_TABLES = {"products": "product_snapshot", "carts": "cart_snapshot", "users": "user_snapshot"}


def new_database(spark: SparkSession, label: str) -> str:
    """A fresh catalog database stored in a fresh folder of the shared folder."""
    name = unique_name(label)
    W.create_database(spark, name, new_work_dir(spark, label))
    return name


def shop_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three delivered shop tables, by entity."""
    return {
        "products": shop_products(spark, data_dir),
        "carts": shop_carts(spark, data_dir),
        "users": shop_users(spark, data_dir),
    }


def snapshot_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three text snapshots of the earlier run, by entity."""
    return {e: read_table(spark, data_dir, t) for e, t in SNAPSHOT_TABLES.items()}


def _counts_frame(spark: SparkSession, key: str, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(e, int(n)) for e, n in counts.items()], f"{key} string, rows bigint"
    )


# --- staged and direct routes ---------------------------------------------------


def transform_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and clean the text snapshots and save clean snapshots; rows per entity."""
    clean_dir = new_work_dir(spark, "clean")
    saved = etl.transform_stage(snapshot_raw(spark, data_dir), clean_dir, RUN_LOADED_AT, POSITION)
    return _counts_frame(spark, "entity", saved)


def load_warehouse(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Transform the text snapshots, then load the clean snapshots; rows per table.

    Replaces the tables of ``database``, or fills a new one if none is named.
    """
    clean_dir = new_work_dir(spark, "clean")
    etl.transform_stage(snapshot_raw(spark, data_dir), clean_dir, RUN_LOADED_AT, POSITION)
    database = database or new_database(spark, "warehouse")
    return etl.load_stage(spark, etl.read_clean_snapshots(spark, clean_dir), database)


def direct_etl(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Clean the nested shop tables and replace the warehouse tables; rows per table.

    Replaces the tables of ``database``, or fills a new one if none is named.
    """
    database = database or new_database(spark, "warehouse")
    etl.direct_load(spark, shop_raw(spark, data_dir), database, RUN_LOADED_AT, POSITION)
    return etl.warehouse_counts(spark, database)


def stage_row_counts(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rows per stage and entity of a direct run, into ``database`` or a new one."""
    database = database or new_database(spark, "warehouse")
    return etl.stage_row_counts(spark, shop_raw(spark, data_dir), database, RUN_LOADED_AT)


def refresh_named_warehouse(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the earlier run and then the current one into one warehouse; rows and load time after each.

    Every run replaces the three tables together. ``database`` names the warehouse; without
    it, a new name is made up.
    """
    database = database or unique_name("shop")
    sources = {
        "earlier": (snapshot_raw(spark, data_dir), EARLIER_LOADED_AT),
        "current": (shop_raw(spark, data_dir), str(RUN_LOADED_AT)),
    }
    found = []
    for run, (raw, loaded_at) in sources.items():
        clean = {e: etl.clean_entity(e, decode_nested(df, e), loaded_at, POSITION) for e, df in raw.items()}
        W.publish_tables(clean, database)
        for entity in W.ENTITIES:
            row = W.scan(spark, database, entity).agg(F.count(F.lit(1)), F.max("loaded_at")).first()
            found.append((run, entity, *row))
    return spark.createDataFrame(found, "run string, table_name string, rows bigint, loaded_at timestamp_ntz")


def sales_table(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The current carts' line items with product, buyer's city and amount, saved as table ``sales``.

    Replaces the table in ``database``, or fills a new one if none is named.
    """
    products = clean_products(shop_products(spark, data_dir), RUN_LOADED_AT)
    rows = SA.sales_table(shop_carts(spark, data_dir), products, shop_users(spark, data_dir))
    table = W.table_name(database or new_database(spark, "sales"), "sales")
    W.load_table(rows, table, "replace")
    return spark.table(table)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer buys."""
    products = clean_products(shop_products(spark, data_dir), RUN_LOADED_AT)
    totals, folder = CU.customer_totals(shop_carts(spark, data_dir), products), new_work_dir(spark, "customers")
    totals.write.parquet(folder)
    return CU.customer_segments(spark.read.schema(totals.schema).parquet(folder))


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole warehouse products table after a direct load of the products."""
    database = new_database(spark, "warehouse")
    W.create_tables(spark, database)
    W.replace_table(clean_products(shop_products(spark, data_dir), RUN_LOADED_AT), database, "products")
    return W.scan(spark, database, "products")


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct load times of each clean table of one run (one each)."""
    p, c, u = _clean_three(spark, data_dir)
    return etl.audit_stamp({"products": p, "carts": c, "users": u})


def dashboard_reports(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the warehouse directly, then refresh every dashboard figure from it.

    One row per row of a figure: the figure's name, its ``key`` (the row's first
    column as text; null for the single row of KPIs) and its ``value``, a JSON
    object of all columns. The warehouse is ``database``, or a new one.
    """
    database = database or new_database(spark, "warehouse")
    etl.direct_load(spark, shop_raw(spark, data_dir), database, RUN_LOADED_AT, POSITION)
    products = W.scan(spark, database, "products")
    carts = W.scan(spark, database, "carts")
    users = W.scan(spark, database, "users")
    figures = {
        "kpi_summary": R.kpi_summary(products, carts, users),
        "products_by_category": R.products_by_category(products),
        "price_tier_distribution": R.price_tier_distribution(products),
        "top_rated_products": R.top_rated_products(products),
        "avg_price_by_category": R.avg_price_by_category(products),
        "units_by_product": R.units_by_product(carts, products),
        "product_listing": R.product_listing(products),
    }
    return etl.union_all(
        [
            df.select(
                F.lit(name).alias("figure"),
                (F.lit(None) if name == "kpi_summary" else F.col(df.columns[0])).cast("string").alias("key"),
                F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"),
            )
            for name, df in figures.items()
        ]
    )


# --- snapshots ------------------------------------------------------------------


def raw_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw shop tables as text snapshots, read them back, compare."""
    folder = new_work_dir(spark, "raw")
    reports = []
    for entity, df in shop_raw(spark, data_dir).items():
        path = os.path.join(folder, f"raw_{entity}")
        SN.write_raw_snapshot(df, path, entity)
        back = SN.read_raw_snapshot(spark, path, entity, SHOP_EXTRAS[entity])
        reports.append(SN.roundtrip_report(entity, df, back))
    return etl.union_all(reports)


def clean_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean tables as text snapshots, read them back typed, compare."""
    folder = new_work_dir(spark, "clean")
    p, c, u = _clean_three(spark, data_dir)
    reports = []
    for entity, df in (("products", p), ("carts", c), ("users", u)):
        path = os.path.join(folder, f"clean_{entity}")
        SN.write_clean_snapshot(df, path)
        reports.append(SN.roundtrip_report(entity, df, SN.read_clean_snapshot(spark, path, entity)))
    return etl.union_all(reports)


# --- warehouse write modes and JDBC -------------------------------------------------


def warehouse_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean products twice under each mode; rows after and whether refused."""
    clean = clean_products(shop_products(spark, data_dir), RUN_LOADED_AT)
    database = new_database(spark, "modes")
    frames = []
    for mode in ("replace", "append", "fail"):
        table = f"`{database}`.`products_{mode}`"
        W.load_table(clean, table, mode)
        accepted = W.load_table(clean, table, mode)
        frames.append(
            spark.table(table)
            .agg(F.count(F.lit(1)).alias("rows_after"))
            .select(
                F.lit(mode).alias("mode"), "rows_after", F.lit(not accepted).alias("second_write_failed")
            )
        )
    return etl.union_all(frames)


# Embedded database for the JDBC round trip: in memory, seen only by this process.
DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def jdbc_warehouse_roundtrip(
    spark: SparkSession, data_dir: str, url: str | None = None, ranges: int | None = None
) -> DataFrame:
    """Replace a JDBC carts table with the line items and read it back in ranges."""
    url = url or f"jdbc:derby:memory:shopflow_{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": DERBY_DRIVER}
    items = W.conform(cart_line_items(shop_carts(spark, data_dir), RUN_LOADED_AT), "carts")
    J.write_table(items, url, "carts", properties=props)
    return J.read_ranges(spark, url, "carts", '"cart_id"', ranges, S.warehouse_schema("carts"), props)


# --- quarantine -------------------------------------------------------------------


def _quarantine(spark: SparkSession, findings: DataFrame, label: str) -> DataFrame:
    database = new_database(spark, "quarantine")
    table = f"`{database}`.`{label}`"
    findings.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken product rules per delivered row, written to a quarantine table."""
    return _quarantine(spark, Q.validate_products(shop_products(spark, data_dir)), "products")


def validate_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken cart rules per delivered row, written to a quarantine table."""
    findings = Q.validate_carts(
        shop_carts(spark, data_dir), shop_products(spark, data_dir), shop_users(spark, data_dir)
    )
    return _quarantine(spark, findings, "carts")


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken user rules per delivered row, written to a quarantine table."""
    return _quarantine(spark, Q.validate_users(shop_users(spark, data_dir)), "users")


def duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids delivered more than once, with the position cleaning keeps."""
    return Q.duplicate_product_ids(shop_products(spark, data_dir))


# --- two product runs -------------------------------------------------------------


def earlier_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier product run (text snapshot), decoded and cleaned."""
    earlier = decode_nested(read_table(spark, data_dir, "product_snapshot"), "products")
    return clean_products(earlier, EARLIER_LOADED_AT)


def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products added, removed, changed or unchanged between the earlier and current run."""
    current = clean_products(shop_products(spark, data_dir), RUN_LOADED_AT)
    return CH.product_changes(earlier_clean_products(spark, data_dir), current)


# --- merges -----------------------------------------------------------------------


def merge_products(spark: SparkSession, table: str, clean: DataFrame) -> None:
    """Upsert clean product rows (one per id) into a bucketed products table."""
    rows = W.conform(clean, "products")
    W.merge_by_key(spark, table, rows, clean.select("id"), "id")


def merge_products_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier product run, then upsert the current run by id."""
    database = new_database(spark, "merge")
    table = f"`{database}`.`products`"
    W.create_bucketed_table(spark, table, "products", W.suggested_buckets(shop_products(spark, data_dir)))
    merge_products(spark, table, earlier_clean_products(spark, data_dir))
    merge_products(spark, table, clean_products(shop_products(spark, data_dir), RUN_LOADED_AT))
    merged = W.read_merged(spark, table)
    return merged.select(*[f.name for f in S.CLEAN_PRODUCTS.fields if f.name in merged.columns])


def merge_users_batch(spark: SparkSession, table: str, batch: DataFrame, loaded_at) -> None:
    """Upsert one batch of delivered user rows: the latest row per id wins."""
    latest = keep_last(batch, "id", POSITION)
    rows = W.conform(clean_users(latest, loaded_at), "users")
    W.merge_by_key(spark, table, rows, batch.select("id", POSITION), "id", POSITION)


def merge_carts_batch(spark: SparkSession, table: str, batch: DataFrame, loaded_at) -> None:
    """Upsert one batch of delivered carts: a cart's latest delivery replaces its items."""
    latest = keep_last(batch, "id", POSITION)
    items = W.conform(cart_line_items(latest, loaded_at), "carts")
    delivered = batch.select(F.col("id").alias("cart_id"), POSITION)
    W.merge_by_key(spark, table, items, delivered, "cart_id", POSITION)


def position_batches(df: DataFrame, batches: int, position: str = POSITION) -> list[DataFrame]:
    """Split deliveries into consecutive position ranges, in delivery order.

    The range bounds are approximate quantiles of the position (a handful of
    numbers); every row falls in exactly one range.
    """
    if batches <= 1:
        return [df]
    cuts = df.approxQuantile(position, [i / batches for i in range(1, batches)], 0.001)
    bounds = [None, *sorted(set(cuts)), None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(position) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(position) <= F.lit(hi))
        parts.append(df.where(cond))
    return parts


# Batches a delivery backlog is merged in.
BACKLOG_BATCHES = 4


def merge_carts_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered carts batch by batch into a carts line-item table."""
    database = new_database(spark, "merge")
    table = f"`{database}`.`carts`"
    carts = shop_carts(spark, data_dir)
    # Cart ids grow with delivery time, so id ranges keep a batch's rewrite local.
    W.create_bucketed_table(spark, table, "carts", key_range=W.suggested_key_range(carts, "id"))
    for batch in position_batches(carts, BACKLOG_BATCHES):
        merge_carts_batch(spark, table, batch, RUN_LOADED_AT)
    return W.read_merged(spark, table)


def merge_users_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered users batch by batch into the users table."""
    database = new_database(spark, "merge")
    table = f"`{database}`.`users`"
    users = shop_users(spark, data_dir)
    W.create_bucketed_table(spark, table, "users", W.suggested_buckets(users))
    for batch in position_batches(users, BACKLOG_BATCHES):
        merge_users_batch(spark, table, batch, RUN_LOADED_AT)
    return W.read_merged(spark, table)


# --- approximate figures ------------------------------------------------------------


def approx_units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling products with estimated units, from bounded summaries."""
    return SK.approx_units_by_product(cart_line_items(shop_carts(spark, data_dir), RUN_LOADED_AT))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product category."""
    p, c, _ = _clean_three(spark, data_dir)
    return SK.approx_distinct_buyers(c, p)

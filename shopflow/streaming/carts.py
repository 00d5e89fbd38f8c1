"""Cart records as a stream (Structured Streaming).

Cart records arrive as files in a folder: Parquet (``cart_stream``) or the
API's JSON array responses (``response_stream``). Every query keeps its progress in a checkpoint folder,
so a stopped query started again with the same checkpoint resumes where it
left off: each arriving record is processed exactly once into the sink.

* ``line_items``: unnests arriving carts and appends their line items to a
  Parquet table (the file sink commits each batch once).
* ``latest_carts``: keeps the latest delivered row of every cart in a
  bucketed table; each batch is merged by cart id, keeping the larger
  position, so a replayed batch changes nothing.
* ``units_by_product``: running units per product in the streaming state
  store; each batch's updated totals replace the stored totals by product.
* ``daily_units``: running units per UTC day of the cart time. Records fetched
  too long after their day are counted apart, and a day is closed once no
  record for it can be accepted any more.

Queries run with ``availableNow``: they process what has arrived and stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import parse_utc_instant, utc_day
from ..operators.carts import cart_line_items
from ..operators.products import POSITION
from ..sources import warehouse as W
from ..sources.json_arrays import explode_records

# Bytes of arrived files taken per micro-batch.
BATCH_BYTES = 100 * 2**30
# Days after the end of a cart's day within which it must be fetched to count for it.
DAYS_ACCEPTED = 3


def cart_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    batch_bytes: int = BATCH_BYTES,
    file_format: str = "parquet",
) -> DataFrame:
    """A streaming DataFrame of the cart records arriving in ``source_dir``."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .load(source_dir)
    )


def response_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Records of JSON array responses landing in ``source_dir``, as a stream.

    Each arriving file is read whole and exploded with its origin and index,
    exactly as the batch reader does (``sources.json_arrays``).
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxBytesPerTrigger", batch_bytes)
        .load(source_dir)
        .select(F.col("_metadata.file_path").alias("_file"), "value")
    )
    return explode_records(files, "value", schema, "_file", "src_file")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def line_items(
    carts: DataFrame, sink_dir: str, checkpoint_dir: str, loaded_at: dt.datetime | str
) -> None:
    """Append the line items of arriving carts to a Parquet table."""
    query = (
        cart_line_items(carts, loaded_at)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def latest_carts(
    spark: SparkSession, carts: DataFrame, table: str, checkpoint_dir: str, position: str = POSITION
) -> None:
    """Keep each cart's latest delivered row in a bucketed table (by cart id)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        W.merge_latest(spark, table, batch, "id", position)

    query = (
        carts.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def units_by_product(
    spark: SparkSession,
    carts: DataFrame,
    table: str,
    checkpoint_dir: str,
    loaded_at: dt.datetime | str,
) -> None:
    """Running units per product; updated totals replace the stored ones by product."""
    totals = (
        cart_line_items(carts, loaded_at)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )

    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        W.merge_by_key(spark, table, batch, batch.select("product_id"), "product_id")

    query = (
        totals.writeStream.foreachBatch(replace_totals)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


TOTALS_SCHEMA = T.StructType(
    [T.StructField("product_id", T.LongType()), T.StructField("quantity", T.LongType())]
)


DAYS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        *[T.StructField(c, T.LongType()) for c in ("line_items", "units", "late_line_items", "late_units")],
        T.StructField("last_fetched", T.TimestampType()),
    ]
)


def daily_units(
    spark: SparkSession, carts: DataFrame, table: str, checkpoint_dir: str, days_accepted: int = DAYS_ACCEPTED
) -> None:
    """Running line items and units per UTC day, those of late records apart.

    A record is late if it was fetched more than ``days_accepted`` days after its day
    ended. That depends on the record alone, not on the batch it arrives in, so no
    record is lost. The state holds one row per day.
    """
    items = carts.select(
        utc_day(parse_utc_instant("date")).alias("day"), "fetched_at", F.explode("products").alias("item")
    ).select("day", "fetched_at", F.col("item.quantity").cast("long").alias("quantity"))
    late = F.date_diff(utc_day(F.col("fetched_at")), F.col("day")) > days_accepted
    days = items.groupBy("day").agg(
        F.count_if(~late).alias("line_items"),
        F.sum(F.when(late, 0).otherwise(F.col("quantity"))).alias("units"),
        F.count_if(late).alias("late_line_items"),
        F.sum(F.when(late, F.col("quantity")).otherwise(0)).alias("late_units"),
        F.max("fetched_at").alias("last_fetched"),
    )

    def replace_days(batch: DataFrame, batch_id: int) -> None:
        W.merge_by_key(spark, table, batch, batch.select("day"), "day")

    query = (
        days.writeStream.foreachBatch(replace_days)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def day_totals(spark: SparkSession, table: str, days_accepted: int = DAYS_ACCEPTED) -> DataFrame:
    """The totals kept by ``daily_units``; ``closed`` days accept no further records."""
    days = W.read_merged(spark, table)
    latest = days.agg(F.max("last_fetched")).first()[0]
    closed = F.date_diff(utc_day(F.lit(latest).cast("timestamp")), F.col("day")) > days_accepted
    return days.drop("last_fetched").withColumn("closed", closed).orderBy("day")

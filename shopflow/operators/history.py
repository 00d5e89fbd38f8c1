"""Carts over time: each version of a cart, and months as first reported and as known now.

Deliveries of a cart are compared with their neighbours in one window over the cart's
rows, ordered by position; copies of a row change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_utc_instant, utc_day
from .carts import whole_quantity
from .products import POSITION

CONTENT = ("userId", "date", "products", "__v")
VERSION_COLUMNS = ("id", "version", *CONTENT, "valid_from", "valid_to")


def cart_history(carts: DataFrame, earlier: DataFrame | None = None, position: str = POSITION) -> DataFrame:
    """Every version of each cart's content with the time span in which it was current.

    A delivery whose content equals the one before continues its version. ``valid_to``
    is null for the current version. ``earlier`` is the history up to these deliveries:
    its closed versions stay as they are, and only those still open are continued. Adding
    deliveries batch by batch, in order of position, gives the same history as all at once.
    """
    rows = carts.select("id", position, *CONTENT, F.col("fetched_at").alias("valid_from"), F.lit(None).cast("int").alias("version"))
    closed = None
    if earlier is not None:
        closed = earlier.where("valid_to is not null").select(*VERSION_COLUMNS)
        still_open = earlier.where("valid_to is null").withColumn(position, F.lit(None).cast(carts.schema[position].dataType))
        rows = rows.unionByName(still_open.select(*rows.columns))
    # An open version comes before all deliveries.
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first(position))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in CONTENT])
    starts = rows.withColumn("_starts", (F.row_number().over(order) == 1) | ~same)
    first = F.coalesce(F.max("version").over(Window.partitionBy("id")), F.lit(1))
    numbered = starts.withColumn("version", (first + F.sum(F.col("_starts").cast("int")).over(order) - 1).cast("int")).where("_starts")
    next_start = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    found = numbered.withColumn("valid_to", next_start).select(*VERSION_COLUMNS)
    return found if closed is None else closed.unionByName(found)


def month_close_sales(carts: DataFrame, position: str = POSITION) -> DataFrame:
    """Units per month and product as known when the month closed, and as known now.

    At close, a cart counts as it was last delivered before the first instant of the next
    month; now, as it was last delivered at all. The month is that of the cart's date.
    """
    rows = carts.select("id", position, "fetched_at", "products", parse_utc_instant("date").alias("date"))
    rows = rows.withColumn("month", F.trunc(utc_day("date"), "MM"))
    closing = F.unix_date(F.add_months("month", 1)).cast("long") * 86_400_000_000
    later = Window.partitionBy("id").orderBy(position).rowsBetween(1, Window.unboundedFollowing)
    fetched = F.unix_micros("fetched_at")
    states = rows.withColumns({"_next": F.min(fetched).over(later), "_last": F.count(F.lit(1)).over(later) == 0}).withColumn(
        "_closed", (fetched < closing) & (F.col("_next").isNull() | (F.col("_next") >= closing))
    )
    items = states.where("_closed or _last").select("month", "_closed", "_last", F.explode("products").alias("item"))
    units = whole_quantity(F.col("item.quantity"))

    def known(state: str) -> Column:
        return F.sum(F.when(F.col(state), F.col("units")).otherwise(0))

    return (
        items.select("month", F.col("item.productId").alias("product_id"), "_closed", "_last", units.alias("units"))
        .groupBy("month", "product_id")
        .agg(known("_closed").alias("units_at_close"), known("_last").alias("units_now"))
    )

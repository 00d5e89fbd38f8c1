"""Demand forecast: units of each product in each of the next four weeks.

Units of one week follow from those of the weeks before. How much each of them counts is
learned by least squares from earlier starts, four weeks apart, each seen as it was known
at the time: a cart delivered late is missing from the last weeks of every start alike, so
the learned factors make up for it.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_utc_instant
from ..session import shared_dir
from .carts import latest_cart_versions, whole_quantity
from .products import POSITION, keep_last

#: Weeks forecast from each start; starts are as many weeks apart.
HORIZON = 4
#: A product's units in its last 1, 4 and 12 weeks before the start tell of its next ones.
SPANS = (1, 4, 12)
#: Earlier starts that teach, counted back from the start. The first is left out: carts of its weeks still arrive.
TEACHING = range(2, 10)
WEEK = 7 * 86_400_000_000  # microseconds


def _weeks_before(start: int, instant: Column) -> Column:
    """Whole weeks between an instant and the start; 0 in the last week before it, negative from the start on."""
    return F.floor((F.lit(start - 1) - F.unix_micros(instant)) / F.lit(WEEK)).cast("int")


def _items(carts: DataFrame, *columns: str) -> DataFrame:
    items = carts.select(*columns, F.explode("products").alias("item"))
    return items.select(*columns, F.col("item.productId").alias("product_id"), whole_quantity(F.col("item.quantity")).alias("units"))


def _units_by_start(carts: DataFrame, start: int, position: str) -> DataFrame:
    """Per product and start: units in the last weeks as known then (``last_*``), and in the next ones (``next_*``).

    Start 0 is the given one, start s lies s times four weeks before it. A record is what
    was known of its cart from one start (``_from``) back to another (``_to``).
    """
    starts = F.floor(_weeks_before(start, F.col("fetched_at")) / HORIZON).cast("int")
    rows = carts.where(F.unix_micros("fetched_at") < start).select(
        "id", position, "products", parse_utc_instant("date").alias("date"), F.least(starts, F.lit(TEACHING[-1])).alias("_to")
    )
    later = Window.partitionBy("id").orderBy(F.desc(position)).rowsBetween(Window.unboundedPreceding, -1)
    # One record per cart and start is left before the window over each cart.
    known = keep_last(rows, ["id", "_to"], position).withColumn("_from", F.coalesce(F.max("_to").over(later) + 1, F.lit(0)))
    back = _weeks_before(start, F.col("date"))

    def cell(at: Column, week: Column) -> Column:
        return F.struct(at.cast("int").alias("start"), week.cast("int").alias("week"))

    seen = F.filter(
        F.array(*map(F.lit, range(TEACHING[-1] + 1))),
        lambda s: s.between(F.col("_from"), F.col("_to")) & (back - s * HORIZON).between(0, SPANS[-1] - 1),
    )
    next_start = F.floor(back / HORIZON) + 1
    came = F.when((F.col("_from") == 0) & (back >= 0), F.array(cell(next_start, back - next_start * HORIZON)))
    cells = F.concat(F.transform(seen, lambda s: cell(s, back - s * HORIZON)), F.coalesce(came, F.array().cast("array<struct<start:int,week:int>>")))
    items = _items(known.where("_from <= _to").withColumn("cells", cells).where(F.size("cells") > 0), "cells")
    units = items.select("product_id", "units", F.inline("cells"))

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("units")).otherwise(0)).alias(name)

    week = F.col("week")
    return units.where(F.col("start") <= TEACHING[-1]).groupBy("product_id", "start").agg(
        *[total(week.between(0, n - 1), f"last_{n}") for n in SPANS],
        *[total(week == -1 - h, f"next_{h}") for h in range(HORIZON)],
    )


def _factors(units: DataFrame) -> np.ndarray:
    """Least-squares factors, one row per ``last_*`` column and one column per ``next_*``.

    Their sums are whole numbers, so they are the same however the rows are split.
    """
    last, following = [f"last_{n}" for n in SPANS], [f"next_{h}" for h in range(HORIZON)]
    sums = [F.sum(F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")) for a, b in product(last, last + following)]
    found = units.where(F.col("start").isin(*TEACHING)).agg(*sums).first()
    table = np.array([float(x or 0) for x in found]).reshape(len(last), -1)
    return np.linalg.lstsq(table[:, : len(last)], table[:, len(last) :], rcond=None)[0]


def forecast_units(carts: DataFrame, products: DataFrame, start: dt.datetime, position: str = POSITION) -> DataFrame:
    """Per product id and week from ``start`` (a UTC midnight) on: ``forecast_units``, 0 or more.

    Only records fetched before the start are used; copies of a record change nothing.
    Products without recent sales get 0.
    """
    shared_dir(carts.sparkSession)
    units = _units_by_start(carts, _micros(start), position).checkpoint()  # read twice: to learn and to forecast
    factors = _factors(units)
    now = units.where("start = 0").drop("start")
    weeks = []
    for h in range(HORIZON):
        value = sum((F.col(f"last_{n}") * float(f) for n, f in zip(SPANS, factors[:, h], strict=True)), F.lit(0.0))
        week = F.lit((start + dt.timedelta(weeks=h)).date())
        weeks.append(F.struct(week.alias("week"), F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0)).alias("forecast_units")))
    ids = products.select(F.col("id").alias("product_id"))
    return ids.join(now, "product_id", "left").select("product_id", F.inline(F.array(*weeks)))


def _micros(start: dt.datetime) -> int:
    return int(start.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def with_actual_units(forecast: DataFrame, carts: DataFrame, start: dt.datetime, position: str = POSITION) -> DataFrame:
    """Add ``actual_units``: what the carts, as last delivered, ordered of each product in each forecast week."""
    week = -1 - _weeks_before(_micros(start), parse_utc_instant("date"))
    rows = latest_cart_versions(carts.select("id", position, "date", "products"), position).withColumn("_week", week)
    ordered = _items(rows.where(F.col("_week").between(0, HORIZON - 1)), "_week")
    actual = ordered.groupBy("product_id", F.date_add(F.lit(start.date()), F.col("_week") * 7).alias("week")).agg(
        F.sum("units").alias("actual_units")
    )
    return forecast.join(actual, ["product_id", "week"], "left").select(
        "product_id", "week", "forecast_units", F.coalesce("actual_units", F.lit(0)).alias("actual_units")
    )

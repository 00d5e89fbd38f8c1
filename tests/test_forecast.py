"""The demand forecast: what it may learn from, and its error beside repeating the last week."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow.operators import carts as C
from shopflow.operators import forecast
from shopflow.plans import jobs

START = jobs.FORECAST_START
BEFORE = f"fetched_at < timestamp'{START.isoformat()}Z'"


@pytest.fixture(scope="module")
def carts(spark, sf001):
    return jobs.shop_carts(spark, sf001)


@pytest.fixture(scope="module")
def products(spark, sf001):
    return jobs.clean_products(spark, sf001)


def _units(rows):
    return {(r.product_id, r.week): r.forecast_units for r in rows.collect()}


def test_later_and_repeated_records_change_nothing(carts, products):
    found = _units(forecast.forecast_units(carts, products, START))
    assert len(found) == 4 * products.count() and min(found.values()) >= 0
    assert found == _units(forecast.forecast_units(carts.where(BEFORE), products, START))
    assert found == _units(forecast.forecast_units(carts.unionByName(carts.sample(0.2, seed=1)), products, START))


def test_beats_repeating_the_last_week(spark, sf001, carts):
    known = C.cart_line_items(C.latest_cart_versions(carts.where(BEFORE)))
    day = F.datediff(F.lit(START.date()), F.to_date("date"))
    last = known.where(day.between(1, 7)).groupBy("product_id").agg(F.sum("quantity").alias("last"))
    rows = jobs.demand_forecast(spark, sf001).join(last, "product_id", "left").fillna(0, ["last"])
    error, plain = rows.agg(
        F.sum(F.pow(F.col("forecast_units") - F.col("actual_units"), 2)), F.sum(F.pow(F.col("last") - F.col("actual_units"), 2))
    ).first()
    assert error <= 0.9 * plain


def test_actual_units_equal_a_plain_sum(spark, sf001, carts):
    items = C.cart_line_items(C.latest_cart_versions(carts))
    week = F.floor(F.datediff(F.to_date("date"), F.lit(START.date())) / 7)
    wanted = {(r.product_id, r.w): r.n for r in items.groupBy("product_id", week.alias("w")).agg(F.sum("quantity").alias("n")).collect()}
    for r in jobs.demand_forecast(spark, sf001).collect():
        assert r.actual_units == wanted.get((r.product_id, (r.week - START.date()).days // 7), 0)


def test_without_records_or_sales_the_forecast_is_zero(carts, products):
    few = products.limit(3)
    assert set(_units(forecast.forecast_units(carts.limit(0), few, START)).values()) == {0.0}
    assert _units(forecast.forecast_units(carts, few.limit(0), START)) == {}
    unsold = carts.withColumn("products", F.lit(None).cast(carts.schema["products"].dataType))
    assert set(_units(forecast.forecast_units(unsold, few, START)).values()) == {0.0}

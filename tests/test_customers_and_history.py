"""Basket pairs, customer scores, cart versions and warehouse refreshes on small made-up records."""

from __future__ import annotations

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopflow.operators import baskets, customers, history
from shopflow.plans import etl, runs
from shopflow.sources import warehouse as W

CARTS = "id long, src_pos long, userId long, date string, products array<struct<productId: long, quantity: double>>, __v long, fetched_at timestamp"


def test_pairs_of_a_long_cart_are_complete(spark):
    listed = list(range(1, 200))  # several blocks of first members, the last one partly filled
    carts = spark.createDataFrame([(1, [(p, 1.0) for p in reversed(listed)]), (2, [(7, 1.0), (5, 0.0), (7, 2.0)])], "id long, products array<struct<productId: long, quantity: double>>")
    carts = carts.withColumn("src_pos", F.col("id"))
    products = spark.createDataFrame([(p,) for p in listed], "id long")
    found = {(r.product_a, r.product_b): r.carts for r in baskets.products_bought_together(carts, products).collect()}
    assert found == {pair: 1 + (pair == (5, 7)) for pair in combinations(listed, 2)}


@pytest.mark.parametrize("batches", [2, 5])
def test_history_does_not_depend_on_batches(spark, odd_dir, batches):
    carts = spark.read.parquet(os.path.join(odd_dir, "shop_carts.parquet"))
    found = None
    for batch in runs.position_batches(carts, batches):
        found = history.cart_history(batch, found).checkpoint()
    whole = history.cart_history(carts)
    assert found.exceptAll(whole).count() == whole.exceptAll(found).count() == 0


def test_content_that_returns_is_a_new_version(spark):
    item = [(1, 1.0)]
    rows = [(1, k, 5, "2024-01-01T00:00:00Z", p, 0, None) for k, p in enumerate([item, item, None, [], item])]
    found = history.cart_history(spark.createDataFrame(rows, CARTS)).orderBy("version").collect()
    assert [r.products and [tuple(x) for x in r.products] for r in found] == [item, None, [], item]


def test_scores_of_equal_customers_are_equal(spark):
    rows = [(k, 1_000 * k, 1 if k < 8 else k, 0) for k in range(10)]
    totals = spark.createDataFrame(rows, "user_id long, at long, carts long, spent_cents long")
    totals = totals.withColumn("last_cart", F.timestamp_micros("at"))
    found = {r.user_id: (r.recency, r.frequency, r.spending) for r in customers.customer_segments(totals).collect()}
    assert found == {k: (1 + k // 2, 1 if k < 8 else 5, 1) for k in range(10)}
    assert customers.customer_segments(totals.limit(0)).count() == 0


def test_a_stopped_refresh_leaves_all_tables_as_they_were(spark, sf0001):
    database = runs.unique_name("refresh")
    clean = {e: etl.clean_entity(e, df, runs.RUN_LOADED_AT, "src_pos") for e, df in runs.shop_raw(spark, sf0001).items()}
    W.publish_tables(clean, database)
    before = {e: W.scan(spark, database, e).count() for e in W.ENTITIES}
    broken = {e: df.limit(1) for e, df in clean.items()}
    broken["users"] = broken["users"].withColumn("id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        W.publish_tables(broken, database)
    assert {e: W.scan(spark, database, e).count() for e in W.ENTITIES} == before
    W.publish_tables({e: df.limit(1) for e, df in clean.items()}, database)
    assert {W.scan(spark, database, e).count() for e in W.ENTITIES} == {1}

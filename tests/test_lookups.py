"""Joins that look up products and users don't sort the many rows on the other side."""

from __future__ import annotations

from shopflow.operators.baskets import products_bought_together
from shopflow.operators.sales import sales_table

CARTS = "id long, userId long, date string, products array<struct<productId:long,quantity:double>>, src_pos long"


def _carts(spark):
    items = [(1, 2.0), (2, 1.0)]
    return spark.createDataFrame([(i, 1, "2024-01-01T00:00:00Z", items, i) for i in range(1, 4)], CARTS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_table_sorts_no_line_items_for_its_joins(spark):
    products = spark.createDataFrame(
        [(1, "lamp", "home", "low", 1.5)], "id long, title string, category string, price_tier string, price double"
    )
    users = spark.createDataFrame([(1, ("Oslo",), 1)], "id long, address struct<city:string>, src_pos long")
    sales = sales_table(_carts(spark), products, users)
    assert "SortMergeJoin" not in _plan(sales)
    assert sorted((r.cart_id, r.item_index, r.title, r.city, r.amount) for r in sales.collect()) == [
        row for i in range(1, 4) for row in ((i, 0, "lamp", "Oslo", 3.0), (i, 1, None, "Oslo", None))
    ]


def test_pairs_are_not_sorted_to_find_their_products(spark):
    products = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    pairs = products_bought_together(_carts(spark), products)
    assert "SortMergeJoin [product_" not in _plan(pairs)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 3, 3, 3, 1.0)]

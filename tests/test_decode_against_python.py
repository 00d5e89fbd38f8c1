"""Decoded snapshot cells equal what Python's own literal parser reads from them."""

from __future__ import annotations

import ast
import os

import pytest

from shopflow.plans import jobs


def _literal(text):
    return None if text is None else ast.literal_eval(text)


def _num(v):
    return None if v is None else float(v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_text(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = {r.src_pos: r for r in spark.read.parquet(os.path.join(data_dir, "user_snapshot.parquet")).collect()}
    for r in jobs.decode_user_text(spark, data_dir).collect():
        name = _literal(raw[r.src_pos].name) or {}
        address = _literal(raw[r.src_pos].address) or {}
        geo = address.get("geolocation") or {}
        assert (r.firstname, r.lastname) == (name.get("firstname"), name.get("lastname"))
        assert (r.city, r.street, r.number, r.zipcode) == (
            address.get("city"), address.get("street"), address.get("number"), address.get("zipcode")
        )
        assert (r.lat, r.long) == (geo.get("lat"), geo.get("long"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cart_item_text(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = []
    for r in spark.read.parquet(os.path.join(data_dir, "cart_snapshot.parquet")).collect():
        for i, item in enumerate(_literal(r.products) or []):
            want.append((r.src_pos, r.id, i, item["productId"], float(item["quantity"])))
    got = [tuple(r) for r in jobs.decode_cart_items_text(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_text(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = []
    for r in spark.read.parquet(os.path.join(data_dir, "product_snapshot.parquet")).collect():
        rating = _literal(r.rating) or {}
        want.append((r.src_pos, r.id, _num(rating.get("rate")), rating.get("count")))
    got = [tuple(r) for r in jobs.decode_rating_text(spark, data_dir).collect()]
    def key(t):
        return (t[0], t[1], str(t[2]), str(t[3]))

    assert sorted(got, key=key) == sorted(want, key=key)


def test_encoded_cells_are_python_literals(spark, sf001):
    from shopflow.functions.literals import encode_literal

    users = jobs.shop_users(spark, sf001)
    rows = users.select(
        "address", "name", encode_literal("address").alias("a"), encode_literal("name").alias("n")
    ).collect()
    for r in rows:
        want_a = None if r.address is None else r.address.asDict(recursive=True)
        want_n = None if r.name is None else r.name.asDict()
        assert _literal(r.a) == want_a
        assert _literal(r.n) == want_n

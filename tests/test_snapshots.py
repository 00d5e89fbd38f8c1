"""Delimited-text snapshots keep text, numbers, nesting and timestamps exactly."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from shopflow import schemas as S
from shopflow.sources import snapshots as SN

# Made-up cell values that stress the text format.
TRICKY = [
    "  padded  ",
    "comma, inside",
    'quote " inside',
    'both \' and " quotes',
    "back\\slash \\\" mixed",
    "line\nbreak",
    "cr\r\nlf",
    "lone\rcr",
    "tab\tand　wide space",
    "ünïcødé 😀",
    "",
    None,
]


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="shopflow-snap-"), name)


def test_raw_snapshot_keeps_every_value(spark):
    schema = T.StructType(list(S.RAW_USERS.fields) + [T.StructField("src_pos", T.LongType())])
    rows = [
        (((text, "-1.5"), text, text, i, "01234"), i, text, text, "pw", (text, None), "1", 0, i)
        for i, text in enumerate(TRICKY)
    ]
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = _fresh("raw_users")
    SN.write_raw_snapshot(df, path, "users")
    back = SN.read_raw_snapshot(spark, path, "users", T.StructType([schema["src_pos"]]))
    report = SN.roundtrip_report("users", df, back).first()
    assert (report.rows_written, report.rows_read, report.mismatched) == (len(TRICKY), len(TRICKY), 0)


def test_clean_snapshot_keeps_types(spark):
    rows = [
        (1, 2, dt.datetime(2024, 3, 2, 13, 4, 55, 120001), 3, -1, dt.datetime(2025, 1, 1, 6, 0, 0, 5)),
        (2, 2, None, 3, 0, None),
    ]
    df = spark.createDataFrame(rows, S.CLEAN_CARTS)
    path = _fresh("clean_carts")
    SN.write_clean_snapshot(df, path)
    back = SN.read_clean_snapshot(spark, path, "carts")
    assert back.schema == S.CLEAN_CARTS
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_snapshot_is_replaced(spark):
    path = _fresh("clean_products")
    schema = S.CLEAN_PRODUCTS
    one = spark.createDataFrame(
        [(1, "t", 1.0, "d", "c", "i", 4.0, 1, "Budget", True, dt.datetime(2025, 1, 1))], schema
    )
    SN.write_clean_snapshot(one.union(one), path)
    SN.write_clean_snapshot(one, path)
    assert SN.read_clean_snapshot(spark, path, "products").count() == 1


def test_single_line_snapshots_read_without_multiline(spark):
    rows = [(1, 2, dt.datetime(2024, 3, 2, 1, 2, 3), 3, 1, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, S.CLEAN_CARTS)
    path = _fresh("clean_carts")
    SN.write_clean_snapshot(df, path)
    back = SN.read_clean_snapshot(spark, path, "carts", multi_line=False)
    assert back.collect() == df.collect()


def test_roundtrip_report_counts_multiset_difference(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (3, "")], "k int, v string")
    r = SN.roundtrip_report("t", a, b).first()
    assert (r.rows_written, r.rows_read, r.mismatched) == (4, 4, 2)


def test_large_snapshots_are_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(SN, "FILE_RECORDS", 100)
    path = _fresh("many_files")
    rows = spark.range(1000).selectExpr("id", "concat('line\\n', id) as text").coalesce(1)
    SN.write_csv(rows, path)
    back = SN.read_csv(spark, path, rows.schema)
    assert len(back.inputFiles()) == 10
    assert sorted(back.collect()) == sorted(rows.collect())

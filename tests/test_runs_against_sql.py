"""Writing jobs with expected-result SQL return the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from shopflow.plans import run_sql, runs

from .compare import assert_same_rows

CHECKED = [
    "direct_etl",
    "stage_row_counts",
    "raw_snapshot_roundtrip",
    "clean_snapshot_roundtrip",
    "audit_stamp",
    "warehouse_scan",
    "warehouse_write_modes",
    "jdbc_warehouse_roundtrip",
    "duplicate_product_ids",
    "validate_products",
    "validate_users",
    "validate_carts",
    "merge_users_into_warehouse",
    "merge_carts_into_warehouse",
    "decode_rating_text",
    "decode_cart_items_text",
    "merge_products_runs",
    "product_changes",
    "transform_snapshot",
    "load_warehouse",
    "refresh_named_warehouse",
    "sales_table",
    "customer_segments",
]

SPARK_JOB = {"decode_rating_text": "shopflow.plans.jobs", "decode_cart_items_text": "shopflow.plans.jobs"}


def _job(name):
    if name in SPARK_JOB:
        from shopflow.plans import jobs

        return getattr(jobs, name)
    return getattr(runs, name)


@pytest.mark.parametrize("name", CHECKED)
def test_run_matches_sql(spark, sf001, name):
    df = _job(name)(spark, sf001)
    assert_same_rows(df, getattr(run_sql, name.upper()), sf001)


@pytest.mark.parametrize(
    "name",
    [
        "validate_products",
        "validate_users",
        "validate_carts",
        "merge_users_into_warehouse",
        "sales_table",
        "customer_segments",
    ],
)
def test_run_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(_job(name)(spark, odd_dir), getattr(run_sql, name.upper()), odd_dir)

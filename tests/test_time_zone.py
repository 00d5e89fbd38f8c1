"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from shopflow.plans import job_sql, jobs, run_sql, runs

from .compare import assert_same_rows

CASES = [
    (jobs.cart_line_items, job_sql.CART_LINE_ITEMS),
    (jobs.cart_casts, job_sql.CART_CASTS),
    (jobs.units_by_day, job_sql.UNITS_BY_DAY),
    (jobs.user_activity, job_sql.USER_ACTIVITY),
    (jobs.fetch_delay_bands, job_sql.FETCH_DELAY_BANDS),
    (runs.validate_carts, run_sql.VALIDATE_CARTS),
    (runs.clean_snapshot_roundtrip, run_sql.CLEAN_SNAPSHOT_ROUNDTRIP),
    (runs.raw_snapshot_roundtrip, run_sql.RAW_SNAPSHOT_ROUNDTRIP),
]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_any_session_zone(spark, sf0001, zone, job, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_rows(job(spark, sf0001), sql, sf0001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_bad_dates_fail_without_ansi_mode(spark):
    from pyspark.sql import functions as F

    from shopflow.functions.times import parse_utc_instant

    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("2024-13-45T00:00:00Z",)], "d string")
        with pytest.raises(Exception):
            df.select(parse_utc_instant(F.col("d"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)

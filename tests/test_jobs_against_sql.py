"""Each job with expected-result SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from shopflow.plans import job_sql, jobs

from .compare import assert_same_rows

# Job name -> whether its rows come in a defined order.
CHECKED = {
    "round_price": False,
    "price_tier": False,
    "flatten_rating": False,
    "high_rated_flag": False,
    "normalize_product_text": False,
    "normalize_user_text": False,
    "flatten_user": False,
    "dedup_products_keep_first": False,
    "explode_cart_items": False,
    "cart_casts": False,
    "latest_cart_versions": False,
    "clean_products": False,
    "cart_line_items": False,
    "clean_users": False,
    "kpi_summary": False,
    "table_row_counts": False,
    "mean_price": False,
    "currency_label": False,
    "title_labels": False,
    "products_by_category": True,
    "price_tier_distribution": True,
    "category_tier_counts": True,
    "high_rated_share_by_category": True,
    "top_rated_products": True,
    "avg_price_by_category": True,
    "units_by_product": True,
    "product_listing": True,
    "units_by_category": True,
    "units_by_price_tier": True,
    "units_by_day": True,
    "user_activity": False,
    "units_by_city": True,
    "top_products_per_category": True,
    "orphan_cart_items": True,
    "unknown_cart_users": True,
    "cart_size_distribution": True,
    "repeated_products_in_cart": True,
    "revenue_by_category": True,
    "fetch_delay_bands": True,
    "revenue_by_day": True,
    "products_bought_together": False,
    "cohort_retention": False,
    "cart_history": False,
    "month_close_sales": False,
}


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, getattr(job_sql, name.upper()), sf001, ordered=CHECKED[name])


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, getattr(job_sql, name.upper()), odd_dir, ordered=False)

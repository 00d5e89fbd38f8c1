"""Jobs over a folder of shop tables: each takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per name (``shop_products.parquet``,
``shop_carts.parquet``, ...). Every job reads whole tables and returns a lazy
DataFrame; jobs that write snapshots or tables do so under the session's
shared folder and return what they wrote, read back.

All jobs of a run stamp their clean rows with ``RUN_LOADED_AT`` unless told
otherwise, so results are repeatable and comparable between runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import baskets as B
from ..operators import carts as C
from ..operators import customers as CU
from ..operators import decode as D
from ..operators import forecast as FO
from ..operators import history as H
from ..operators import products as P
from ..operators import reports as R
from ..operators import sales as SA
from ..operators import users as U
from ..session import read_table

# Load time stamped on clean rows by the jobs below (a local wall-clock time).
RUN_LOADED_AT = dt.datetime(2025, 1, 1, 6, 0, 0)

# First day (UTC) of the weeks that the demand forecast covers.
FORECAST_START = dt.datetime(2024, 12, 2)


def shop_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered product records."""
    return read_table(spark, data_dir, "shop_products")


def shop_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered cart documents."""
    return read_table(spark, data_dir, "shop_carts")


def shop_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered user records."""
    return read_table(spark, data_dir, "shop_users")


# --- clean tables ---------------------------------------------------------


def clean_products(spark: SparkSession, data_dir: str, loaded_at=RUN_LOADED_AT) -> DataFrame:
    """Clean product table of ``shop_products``."""
    return P.clean_products(shop_products(spark, data_dir), loaded_at)


def cart_line_items(spark: SparkSession, data_dir: str, loaded_at=RUN_LOADED_AT) -> DataFrame:
    """Clean line-item table of ``shop_carts``."""
    return C.cart_line_items(shop_carts(spark, data_dir), loaded_at)


def clean_users(spark: SparkSession, data_dir: str, loaded_at=RUN_LOADED_AT) -> DataFrame:
    """Clean user table of ``shop_users``."""
    return U.clean_users(shop_users(spark, data_dir), loaded_at)


# --- single cleaning steps ------------------------------------------------


def round_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered product row: the price rounded to cents, ties to even (NaN made null)."""
    return P.round_price(shop_products(spark, data_dir))


def price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered product row: the rounded price and its tier (Budget, Mid, Premium, Luxury)."""
    return P.price_tiers(shop_products(spark, data_dir))


def flatten_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered products with the nested rating replaced by rate and count columns, values as delivered."""
    return P.flatten_rating(shop_products(spark, data_dir))


def high_rated_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered product row: the rating (NaN made null) and whether it reaches 4.0."""
    return P.high_rated_flag(shop_products(spark, data_dir))


def normalize_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered product row: the stripped title and the stripped, lower-cased category."""
    return P.normalize_product_text(shop_products(spark, data_dir))


def dedup_products_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivered record of each product id, all columns unchanged."""
    return P.keep_first(shop_products(spark, data_dir), "id", P.POSITION)


def cart_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cart item: the cart time as a UTC instant and the quantity truncated to a whole number."""
    return C.cart_casts(shop_carts(spark, data_dir))


def explode_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cart item: renamed ids, the date text and the quantity, values as delivered."""
    return C.explode_cart_items(shop_carts(spark, data_dir))


def latest_cart_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently delivered record of each cart id."""
    return C.latest_cart_versions(shop_carts(spark, data_dir))


def flatten_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered user row: full name, and city and zip code as delivered."""
    return U.flatten_user(shop_users(spark, data_dir))


def normalize_user_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered user row: lower-cased, stripped email and stripped username."""
    return U.normalize_user_text(shop_users(spark, data_dir))


def decode_rating_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and count decoded from the Python-literal rating text of the earlier product run."""
    return D.decode_rating_text(read_table(spark, data_dir, "product_snapshot"))


def decode_cart_items_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item decoded from the Python-literal item lists of the earlier cart run."""
    return D.decode_cart_items_text(read_table(spark, data_dir, "cart_snapshot"))


def decode_user_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and address fields decoded from the Python-literal text of the earlier user run."""
    return D.decode_user_text(read_table(spark, data_dir, "user_snapshot"))


# --- reports ----------------------------------------------------------------


def _clean_three(spark: SparkSession, data_dir: str, loaded_at=RUN_LOADED_AT):
    return (
        clean_products(spark, data_dir, loaded_at),
        cart_line_items(spark, data_dir, loaded_at),
        clean_users(spark, data_dir, loaded_at),
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: products, order line items, users, mean price and its dollar label."""
    return R.kpi_summary(*_clean_three(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each clean table (products, carts as line items, users)."""
    return R.table_row_counts(*_clean_three(spark, data_dir))


def mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null clean prices and how many there are."""
    return R.mean_price(clean_products(spark, data_dir))


def currency_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean product's price as dollar text with two decimals."""
    return R.currency_labels(clean_products(spark, data_dir))


def title_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean product's title cut to 30 characters, with and without an ellipsis."""
    return R.title_labels(clean_products(spark, data_dir))


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean products per category."""
    return R.products_by_category(clean_products(spark, data_dir))


def price_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean products per price tier, largest first."""
    return R.price_tier_distribution(clean_products(spark, data_dir))


def category_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean products per category and price tier."""
    return R.category_tier_counts(clean_products(spark, data_dir))


def high_rated_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: products, high-rated products and their share."""
    return R.high_rated_share_by_category(clean_products(spark, data_dir))


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated clean products, titles shortened for display."""
    return R.top_rated_products(clean_products(spark, data_dir))


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean clean price per category."""
    return R.avg_price_by_category(clean_products(spark, data_dir))


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered per product with its title cut to 30 characters, largest first."""
    return R.units_by_product(cart_line_items(spark, data_dir), clean_products(spark, data_dir))


def product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean products, most expensive first."""
    return R.product_listing(clean_products(spark, data_dir))


# --- sales analyses ---------------------------------------------------------


def units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items and units ordered per product category."""
    return SA.units_by_category(cart_line_items(spark, data_dir), clean_products(spark, data_dir))


def units_by_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items and units ordered per price tier, most units first."""
    return SA.units_by_price_tier(
        cart_line_items(spark, data_dir), clean_products(spark, data_dir)
    )


def units_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts, line items and units per UTC day of the cart time."""
    return SA.units_by_day(cart_line_items(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buying user: carts, line items, units, and first and last cart time."""
    return SA.user_activity(cart_line_items(spark, data_dir))


def units_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and units per city of the users' latest records."""
    return SA.units_by_city(cart_line_items(spark, data_dir), shop_users(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling products of each category."""
    return SA.top_products_per_category(
        cart_line_items(spark, data_dir), clean_products(spark, data_dir)
    )


def orphan_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered product ids missing from the product records: line items, carts, units."""
    return SA.orphan_cart_items(cart_line_items(spark, data_dir), shop_products(spark, data_dir))


def unknown_cart_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart owners missing from the user records: cart rows and carts."""
    return SA.unknown_cart_users(shop_carts(spark, data_dir), shop_users(spark, data_dir))


def cart_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered cart rows (copies once) per number of listed items."""
    return SA.cart_size_distribution(shop_carts(spark, data_dir))


def repeated_products_in_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered cart row, the products it lists more than once."""
    return SA.repeated_products_in_cart(shop_carts(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and exact revenue (units x clean price) per category."""
    return SA.revenue_by_category(
        cart_line_items(spark, data_dir), clean_products(spark, data_dir)
    )


def fetch_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered cart rows per band of days between cart time and fetch time."""
    return SA.fetch_delay_bands(shop_carts(spark, data_dir))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and exact revenue of priced matched line items per UTC day."""
    return SA.revenue_by_day(cart_line_items(spark, data_dir), clean_products(spark, data_dir))


# --- customers, baskets and history -----------------------------------------


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products that share a cart: how often, and how much more often than chance."""
    return B.products_bought_together(shop_carts(spark, data_dir), shop_products(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by month of first cart, and the share of them active in each later month."""
    return CU.cohort_retention(shop_carts(spark, data_dir))


def cart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version of every cart's content, with the time span in which it was current."""
    return H.cart_history(shop_carts(spark, data_dir))


def month_close_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per month and product as known when the month closed, and as known now."""
    return H.month_close_sales(shop_carts(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product expected in each of four weeks, beside those ordered in the end."""
    carts = shop_carts(spark, data_dir)
    forecast = FO.forecast_units(carts, clean_products(spark, data_dir), FORECAST_START)
    return FO.with_actual_units(forecast, carts, FORECAST_START)

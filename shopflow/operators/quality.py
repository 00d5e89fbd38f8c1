"""Data-quality checks on delivered records, and the repeated product ids.

Validation only reports: each check returns one row per (delivered row, broken
rule) for a quarantine table, while cleaning still receives every row. Rows
sharing a position are copies and are checked once.

Row-level rules are computed in one projection and unpivoted with
``explode`` of the array of broken rule names. For rules that need another table
(unknown products or users), the distinct keys without a record are found first, and
only rows that name one of these are kept.
Copies of a row yield identical findings, which are taken once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null, round_cents
from ..functions.text import is_blank, strip_space
from ..functions.times import parse_utc_instant
from .products import POSITION
from .sales import rows_with_missing_keys

# Zip codes: five ASCII digits, optionally a hyphen and four more. Patterns end
# in \z, since Java's $ also matches before a final line break.
ZIPCODE_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"
# An email holds exactly one @ with at least one character on each side.
EMAIL_PATTERN = r"^[^@]+@[^@]+\z"


def _with_duplicate_flag(df: DataFrame, key: str, position: str) -> DataFrame:
    """Flag rows that are not the first delivered row of their key.

    The first position per key is a hash aggregate (combined map-side, so a hot
    key costs one row per partition) joined back on the key, rather than a
    window that would put every row of a hot key into one task.
    """
    firsts = df.groupBy(key).agg(F.min(position).alias("_first_pos"))
    return (
        df.join(firsts, key, "inner")
        .withColumn("_duplicate_id", F.col(position) > F.col("_first_pos"))
        .drop("_first_pos")
    )


def _broken_rules(df: DataFrame, rules: dict[str, Column], position: str) -> DataFrame:
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    # Copies of a row give identical output rows; taking them once here keeps
    # the distinct on three narrow columns instead of on the wide input.
    return df.select(position, "id", F.explode(F.array_compact(flags)).alias("rule")).distinct()


def validate_products(products: DataFrame, position: str = POSITION) -> DataFrame:
    """Rows of broken product rules: (position, id, rule)."""
    rows = _with_duplicate_flag(products, "id", position)
    price = nan_to_null("price")
    rounded = round_cents("price")
    rate = F.col("rating.rate")
    rules = {
        "duplicate_id": F.col("_duplicate_id"),
        "missing_title": is_blank("title"),
        "missing_category": is_blank("category"),
        "missing_price": price.isNull(),
        "price_out_of_range": price.isNotNull() & ((rounded <= 0) | (rounded > 999)),
        "missing_rating": F.col("rating").isNull() | nan_to_null(rate).isNull(),
        "rating_out_of_range": (nan_to_null(rate) < 0) | (nan_to_null(rate) > 5),
    }
    return _broken_rules(rows, rules, position)


def validate_users(users: DataFrame, position: str = POSITION) -> DataFrame:
    """Rows of broken user rules: (position, id, rule)."""
    rows = _with_duplicate_flag(users, "id", position)
    email = strip_space("email")
    rules = {
        "duplicate_id": F.col("_duplicate_id"),
        "missing_email": is_blank("email"),
        "bad_email": ~is_blank("email") & ~email.rlike(EMAIL_PATTERN),
        "missing_name": F.col("name").isNull()
        | F.col("name.firstname").isNull()
        | F.col("name.lastname").isNull(),
        "missing_city": F.col("address").isNull() | F.col("address.city").isNull(),
        "bad_zipcode": F.coalesce(~F.col("address.zipcode").rlike(ZIPCODE_PATTERN), F.lit(True)),
    }
    return _broken_rules(rows, rules, position)


def validate_carts(
    carts: DataFrame, products: DataFrame, users: DataFrame, position: str = POSITION
) -> DataFrame:
    """Rows of broken cart rules: (position, id, rule).

    Row rules: ``no_items``, ``bad_quantity`` (not whole, or at most 0),
    ``duplicate_item`` and ``date_after_fetch``. Table rules:
    ``unknown_product`` and ``unknown_user``.
    """
    rows = carts.select(position, "id", "userId", "date", "products", "fetched_at")
    items = F.col("products")
    quantities_bad = F.exists(
        items, lambda it: (it["quantity"] != F.floor(it["quantity"])) | (it["quantity"] <= 0)
    )
    ids = F.transform(items, lambda it: it["productId"])
    rules = {
        "no_items": items.isNull() | (F.size(items) == 0),
        "bad_quantity": F.coalesce(quantities_bad, F.lit(False)),
        "duplicate_item": F.coalesce(F.size(F.array_distinct(ids)) < F.size(ids), F.lit(False)),
        "date_after_fetch": parse_utc_instant("date") > F.col("fetched_at"),
    }
    row_rules = _broken_rules(rows, rules, position)

    item_ids = rows.select(position, "id", F.explode("products.productId").alias("productId"))
    unknown_product = (
        rows_with_missing_keys(item_ids, "productId", products, "id")
        .select(position, "id")
        .distinct()
        .withColumn("rule", F.lit("unknown_product"))
    )
    unknown_user = (
        rows_with_missing_keys(rows, "userId", users, "id")
        .select(position, "id")
        .distinct()
        .withColumn("rule", F.lit("unknown_user"))
    )
    return row_rules.unionByName(unknown_product).unionByName(unknown_user)


def duplicate_product_ids(products: DataFrame, position: str = POSITION) -> DataFrame:
    """Ids delivered more than once: rows, versions, distinct titles, kept position."""
    # Rows sharing a position are copies, so one distinct count is left for the ids.
    versions = products.groupBy("id", position).agg(F.count(F.lit(1)).alias("copies"), F.min("title").alias("title"))
    return (
        versions.groupBy("id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(position).alias("versions"),
            F.countDistinct("title").alias("titles"),
            F.min(position).alias("kept_src_pos"),
        )
        .where(F.col("rows") > 1)
        .orderBy("id")
    )

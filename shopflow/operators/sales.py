"""Sales analyses over line items, products and users.

Line items are the large side. Each analysis aggregates them to the join key
first (product or user), so joins see one row per key, and the hot keys (best
selling products, the shared guest account) are combined map-side by the
partial aggregation instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import cents
from ..functions.times import parse_utc_instant, utc_day
from .carts import whole_quantity
from .products import POSITION, keep_last

# Number of products per category the top-products report keeps.
TOP_PER_CATEGORY = 3


def _per_product(line_items: DataFrame) -> DataFrame:
    return line_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_items"), F.sum("quantity").alias("units")
    )


def units_by_category(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Matched line items and units per non-null product category."""
    per_product = _per_product(line_items)
    cats = products.select("id", "category").where(F.col("category").isNotNull())
    return (
        per_product.join(cats, per_product["product_id"] == cats["id"], "inner")
        .groupBy("category")
        .agg(F.sum("line_items").alias("line_items"), F.sum("units").alias("units"))
        .orderBy("category")
    )


def units_by_price_tier(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Matched line items and units per price tier, most units first."""
    per_product = _per_product(line_items)
    tiers = products.select("id", "price_tier").where(F.col("price_tier").isNotNull())
    return (
        per_product.join(tiers, per_product["product_id"] == tiers["id"], "inner")
        .groupBy("price_tier")
        .agg(F.sum("line_items").alias("line_items"), F.sum("units").alias("units"))
        .orderBy(F.desc("units"), "price_tier")
    )


def _per_cart(line_items: DataFrame, key: Column, *extra) -> DataFrame:
    """Line items and units per (key, cart): the first of two aggregation levels.

    Distinct carts per key then become a plain count of the second level, so
    no ``Expand`` of the input is needed and both levels combine map-side.
    """
    return line_items.groupBy(key.alias("_key"), "cart_id").agg(
        F.count(F.lit(1)).alias("line_items"), F.sum("quantity").alias("units"), *extra
    )


def units_by_day(line_items: DataFrame) -> DataFrame:
    """Carts, line items and units per UTC calendar day of the cart time."""
    return (
        _per_cart(line_items, utc_day("date"))
        .groupBy(F.col("_key").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("carts"),
            F.sum("line_items").alias("line_items"),
            F.sum("units").alias("units"),
        )
        .orderBy("day")
    )


def user_activity(line_items: DataFrame) -> DataFrame:
    """Per user with line items: carts, line items, units, first and last cart time."""
    per_cart = _per_cart(
        line_items, F.col("user_id"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    return per_cart.groupBy(F.col("_key").alias("user_id")).agg(
        F.count(F.lit(1)).alias("carts"),
        F.sum("line_items").alias("line_items"),
        F.sum("units").alias("units"),
        F.min("first").alias("first_cart"),
        F.max("last").alias("last_cart"),
    )


def latest_user_cities(users: DataFrame, position: str = POSITION) -> DataFrame:
    """Each user id's city from its latest delivered record, exactly as delivered."""
    latest = keep_last(users.select("id", position, F.col("address.city").alias("city")), "id", position)
    return latest.select("id", "city")


def units_by_city(line_items: DataFrame, users: DataFrame, position: str = POSITION) -> DataFrame:
    """Buyers and units per city of the user's latest record; unmatched users left out."""
    per_user = line_items.groupBy("user_id").agg(F.sum("quantity").alias("units"))
    cities = latest_user_cities(users, position).where(F.col("city").isNotNull())
    return (
        per_user.join(cities, per_user["user_id"] == cities["id"], "inner")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("units").alias("units"))
        .orderBy("city")
    )


def top_products_per_category(
    line_items: DataFrame, products: DataFrame, n: int = TOP_PER_CATEGORY
) -> DataFrame:
    """The ``n`` products with most units in each category, ties by product id.

    The window runs over one row per sold product, and ``rank <= n`` lets Spark
    keep only the top rows of each partition before the shuffle.
    """
    totals = line_items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    cats = products.select("id", "category").where(F.col("category").isNotNull())
    matched = totals.join(cats, totals["product_id"] == cats["id"], "inner")
    w = Window.partitionBy("category").orderBy(F.desc("units"), F.asc("product_id"))
    return (
        matched.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("category", "rank", "product_id", "units")
        .orderBy("category", "rank")
    )


def missing_keys(facts: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """Distinct values of ``facts[key]`` that ``known[known_key]`` lacks.

    The fact side is reduced to its distinct keys (combined map-side) before
    the anti-join, so the large side is never shuffled by a possibly hot key;
    the result is small and can be broadcast by adaptive execution.
    """
    keys = facts.select(key).distinct()
    return keys.join(known.select(F.col(known_key).alias(key)).distinct(), key, "left_anti")


def rows_with_missing_keys(facts: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """Rows of ``facts`` whose ``key`` (null included) ``known`` lacks, as an anti-join gives."""
    missing = missing_keys(facts, key, known, known_key).withColumnRenamed(key, "_missing")
    return facts.join(missing, facts[key].eqNullSafe(missing["_missing"]), "left_semi")


def orphan_cart_items(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line items naming no delivered product id, per product id."""
    orphans = rows_with_missing_keys(line_items, "product_id", products, "id")
    return (
        _per_cart(orphans, F.col("product_id"))
        .groupBy(F.col("_key").alias("product_id"))
        .agg(
            F.sum("line_items").alias("line_items"),
            F.count(F.lit(1)).alias("carts"),
            F.sum("units").alias("units"),
        )
        .orderBy("product_id")
    )


def unknown_cart_users(carts: DataFrame, users: DataFrame) -> DataFrame:
    """Cart owners with no user record: cart rows and distinct carts per owner."""
    per_cart = (
        rows_with_missing_keys(carts.select("userId", "id"), "userId", users, "id")
        .groupBy("userId", "id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_cart.groupBy("userId")
        .agg(F.sum("rows").alias("cart_rows"), F.count(F.lit(1)).alias("carts"))
        .orderBy("userId")
    )


def item_count(products="products") -> F.Column:
    """Length of an item list; 0 for an empty or null list."""
    c = F.col(products) if isinstance(products, str) else products
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def cart_size_distribution(carts: DataFrame, position: str = POSITION) -> DataFrame:
    """Number of delivered cart rows (copies taken once) per item count."""
    rows = carts.select(position, item_count().alias("items")).dropDuplicates([position])
    return rows.groupBy("items").agg(F.count(F.lit(1)).alias("carts")).orderBy("items")


def repeated_products_in_cart(carts: DataFrame, position: str = POSITION) -> DataFrame:
    """Per delivered row, the products its list names more than once.

    Repeats are found inside each row with array functions (no shuffle of the
    items); only the small result is deduplicated, which takes copies of a row
    (equal position) once.
    """
    items = F.col("products")
    ids = F.array_distinct(F.transform(items, lambda it: it["productId"]))

    def stats(pid):
        same = F.filter(items, lambda it: it["productId"] == pid)
        total = F.aggregate(same, F.lit(0.0), lambda acc, it: acc + it["quantity"])
        return F.struct(pid.alias("product_id"), F.size(same).cast("long").alias("times"), total.alias("quantity"))

    repeats = F.filter(F.transform(ids, stats), lambda s: s["times"] > 1)
    found = carts.select(position, F.col("id").alias("cart_id"), F.explode(repeats).alias("r"))
    return (
        found.select(position, "cart_id", "r.product_id", "r.times", "r.quantity")
        .dropDuplicates([position, "product_id"])
        .orderBy(position, "product_id")
    )


def revenue_by_category(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue (units x clean price) per non-null category of matched items.

    Revenue is summed in whole cents per product first, so it is exact; items
    of products without a price add units but no revenue.
    """
    per_product = line_items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    priced = products.select("id", "category", cents("price").alias("cents")).where(
        F.col("category").isNotNull()
    )
    return (
        per_product.join(priced, per_product["product_id"] == priced["id"], "inner")
        .groupBy("category")
        .agg(
            F.sum("units").alias("units"),
            (F.sum(F.col("units") * F.col("cents")) / 100.0).alias("revenue"),
        )
        .orderBy(F.desc("revenue"), "category")
    )


def revenue_by_day(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and exact revenue per UTC day of the cart time, over priced matched items.

    Line items are first summed per (day, product), so the join with the
    product prices sees one row per product and day; revenue is summed in
    whole cents.
    """
    per_day = line_items.groupBy(utc_day("date").alias("day"), "product_id").agg(
        F.sum("quantity").alias("units")
    )
    prices = products.select("id", cents("price").alias("cents")).where(F.col("cents").isNotNull())
    return (
        per_day.join(prices, per_day["product_id"] == prices["id"], "inner")
        .groupBy("day")
        .agg(
            F.sum("units").alias("units"),
            (F.sum(F.col("units") * F.col("cents")) / 100.0).alias("revenue"),
        )
        .orderBy("day")
    )


# Fetch delays (whole days from cart time to fetch time) grouped into bands.
DELAY_BANDS = (
    ("before_cart_time", None, 0),
    ("0-3 days", 0, 4),
    ("4-59 days", 4, 60),
    ("60+ days", 60, None),
)


def fetch_delay_bands(carts: DataFrame, position: str = POSITION) -> DataFrame:
    """Delivered cart rows (copies once) per band of delay between cart time and fetch.

    A negative delay means the cart time lies after the fetch; 60 days or more
    marks the late carts.
    """
    seconds = F.unix_micros(F.col("fetched_at")) - F.unix_micros(parse_utc_instant("date"))
    days = F.floor(seconds / F.lit(86_400_000_000))
    band = None
    for label, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days < hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    rows = carts.select(position, band.alias("band"), days.alias("days")).dropDuplicates([position])
    return (
        rows.groupBy("band")
        .agg(F.count(F.lit(1)).alias("carts"), F.max("days").alias("max_days"))
        .orderBy("band")
    )


def sales_table(carts: DataFrame, products: DataFrame, users: DataFrame, position: str = POSITION) -> DataFrame:
    """Every line item of the carts' latest state with its product, its buyer's city and its amount.

    Both sides joined in have one row per id, so each line item stays one row; without such
    a product or user their columns are null. Adaptive execution broadcasts a small side and
    splits the rows of a hot key (the guest account, an unlisted product) in a larger join.
    """
    latest = keep_last(carts.select("id", position, "userId", "date", "products"), "id", position)
    items = latest.select(
        F.col("id").alias("cart_id"),
        F.col("userId").alias("user_id"),
        parse_utc_instant("date").alias("date"),
        F.posexplode("products").alias("item_index", "item"),
    ).withColumns({"product_id": F.col("item.productId"), "quantity": whole_quantity(F.col("item.quantity"))})
    listed = products.select(F.col("id").alias("product_id"), "title", "category", "price_tier", "price")
    cities = latest_user_cities(users, position).withColumnRenamed("id", "user_id")
    matched = items.join(listed.hint("shuffle_hash"), "product_id", "left")
    return matched.join(cities.hint("shuffle_hash"), "user_id", "left").select(
        *("cart_id", "item_index", "user_id", "date", "product_id", "quantity"),
        *("title", "category", "price_tier", "price", "city"),
        (F.col("quantity") * F.col("price")).alias("amount"),
    )

"""Dashboard reports over the clean tables.

Every report is a lazy DataFrame. Group keys that are null are left out before
grouping, as the dashboard's group-bys drop them. Means of prices are taken as
an exact sum of whole cents divided by the count, so they do not depend on the
order in which partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import cents, currency_label, mean_from_cents
from ..functions.text import title_cut, title_short

# Number of products the top-rated report shows.
TOP_RATED = 10


def _mean_price(price: str = "price") -> list:
    priced = F.count(price)
    return [mean_from_cents(F.sum(cents(price)), priced).alias("mean"), priced.alias("priced")]


def kpi_summary(products: DataFrame, line_items: DataFrame, users: DataFrame) -> DataFrame:
    """One row of headline figures.

    ``total_orders`` counts line items, not carts: the dashboard calls line
    items orders and that figure is kept. The mean price skips missing prices
    and is labelled as dollar text. Each table is aggregated on its own; the
    partial results are stacked and folded into one row by one aggregation.
    """

    def metrics(df: DataFrame, **aggs) -> DataFrame:
        row = df.agg(*[a.cast("long").alias(name) for name, a in aggs.items()])
        return row.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in aggs])
            ).alias("m")
        ).select("m.metric", "m.value")

    stacked = (
        metrics(
            products,
            total_products=F.count(F.lit(1)),
            cent_sum=F.sum(cents("price")),
            priced=F.count("price"),
        )
        .unionByName(metrics(line_items, total_orders=F.count(F.lit(1))))
        .unionByName(metrics(users, total_users=F.count(F.lit(1))))
    )

    def pick(name: str) -> F.Column:
        return F.max(F.when(F.col("metric") == name, F.col("value")))

    row = stacked.agg(
        *[pick(n).alias(n) for n in ("total_products", "total_orders", "total_users", "cent_sum", "priced")]
    )
    mean = mean_from_cents(F.col("cent_sum"), F.col("priced"))
    return row.select(
        "total_products",
        "total_orders",
        "total_users",
        mean.alias("avg_product_price"),
        currency_label(mean).alias("avg_product_price_label"),
    )


def table_row_counts(products: DataFrame, line_items: DataFrame, users: DataFrame) -> DataFrame:
    """Row count of each clean table: products, carts (line items) and users."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in (("products", products), ("carts", line_items), ("users", users))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def mean_price(products: DataFrame) -> DataFrame:
    """Mean of the non-null clean prices and how many were averaged."""
    return products.agg(*_mean_price()).select(F.col("mean").alias("mean_price"), "priced")


def currency_labels(products: DataFrame) -> DataFrame:
    """Each product's price as dollar text with two decimals."""
    return products.select("id", "price", currency_label("price").alias("price_label"))


def title_labels(products: DataFrame) -> DataFrame:
    """Each product's title cut to 30 characters, with and without an ellipsis."""
    return products.select(
        "id",
        title_short("title").alias("title_short"),
        title_cut("title").alias("title_cut"),
    )


def products_by_category(products: DataFrame) -> DataFrame:
    """Number of products per non-null category, by category."""
    return (
        products.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("category")
    )


def price_tier_distribution(products: DataFrame) -> DataFrame:
    """Number of products per tier, largest first, ties by tier; no tier left out."""
    return (
        products.where(F.col("price_tier").isNotNull())
        .groupBy(F.col("price_tier").alias("tier"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "tier")
    )


def category_tier_counts(products: DataFrame) -> DataFrame:
    """Number of products per (category, tier) pair that occurs."""
    return (
        products.where(F.col("category").isNotNull() & F.col("price_tier").isNotNull())
        .groupBy("category", "price_tier")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("category", "price_tier")
    )


def high_rated_share_by_category(products: DataFrame) -> DataFrame:
    """Per category: products, how many are high rated, and that share."""
    return (
        products.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count(F.when(F.col("high_rated"), F.lit(1))).alias("high_rated"),
        )
        .withColumn("share", F.col("high_rated") / F.col("products"))
        .orderBy("category")
    )


def top_rated_products(products: DataFrame, n: int = TOP_RATED) -> DataFrame:
    """The ``n`` best-rated products, missing ratings last, ties by id.

    Spark plans ``orderBy().limit()`` as a per-partition top-n merged once
    (``TakeOrderedAndProject``), so no full sort happens.
    """
    return (
        products.orderBy(F.desc_nulls_last("rating_rate"), F.asc("id"))
        .limit(n)
        .select(
            title_short("title").alias("title"),
            "rating_rate",
            "price",
            "category",
        )
    )


def avg_price_by_category(products: DataFrame) -> DataFrame:
    """Unrounded mean price per non-null category, by category."""
    return (
        products.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(mean_from_cents(F.sum(cents("price")), F.count("price")).alias("price"))
        .orderBy("category")
    )


def units_by_product(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units ordered per product, with its title cut to 30 characters.

    Line items are summed per product before the join, so the join sees one
    row per product id rather than one per line item, and the hot best sellers
    are reduced map-side. Unknown and unsold products drop out (inner join).
    Titles are cut after grouping, so equal cut titles stay separate rows.
    """
    totals = line_items.groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    titles = products.select("id", "title")
    return (
        totals.join(titles, totals["product_id"] == titles["id"], "inner")
        .select("product_id", "quantity", "id", title_cut("title").alias("title"))
        .orderBy(F.desc("quantity"), F.asc("product_id"))
    )


def product_listing(products: DataFrame) -> DataFrame:
    """All products, most expensive first, missing prices last, ties by id."""
    return products.select(
        "id", "title", "category", "price", "price_tier", "rating_rate", "high_rated"
    ).orderBy(F.desc_nulls_last("price"), F.asc("id"))

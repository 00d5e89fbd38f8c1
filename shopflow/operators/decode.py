"""Nested cells that may arrive either as values or as Python-literal text.

A column that already holds a struct or array passes through; a text column is
decoded with ``shopflow.functions.literals.decode_literal``. Numbers that the
source may quote (``'4.5'``) or write as integers (a quantity of ``1``) are
decoded as text and then cast, because ``from_json`` would null a value whose
JSON type does not match the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.literals import decode_literal
from .products import POSITION

# Shapes used while decoding text: loosely typed numbers are read as strings.
RATING_TEXT = T.StructType(
    [T.StructField("rate", T.StringType()), T.StructField("count", T.StringType())]
)
CART_ITEMS_TEXT = T.ArrayType(
    T.StructType(
        [T.StructField("productId", T.StringType()), T.StructField("quantity", T.StringType())]
    )
)

# Declared type and decoding shape of every nested column.
NESTED_TYPES = {
    "rating": (S.RATING, RATING_TEXT),
    "products": (T.ArrayType(S.CART_ITEM), CART_ITEMS_TEXT),
    "address": (S.ADDRESS, S.ADDRESS),
    "name": (S.NAME, S.NAME),
}


def decode_column(df: DataFrame, name: str) -> F.Column:
    """The nested column ``name`` as its declared type, decoding text if needed."""
    declared, shape = NESTED_TYPES[name]
    if isinstance(df.schema[name].dataType, T.StringType):
        return decode_literal(name, shape).cast(declared).alias(name)
    return F.col(name).cast(declared).alias(name)


def decode_nested(df: DataFrame, entity: str) -> DataFrame:
    """Decode every nested column of an entity's raw frame, keeping column order."""
    nested = set(S.NESTED_COLUMNS[entity])
    return df.select(*[decode_column(df, c) if c in nested else F.col(c) for c in df.columns])


def decode_rating_text(df: DataFrame, position: str = POSITION) -> DataFrame:
    """Per row: position, id, and the rate and count decoded from the rating cell."""
    rating = decode_column(df, "rating")
    return df.select(position, "id", rating).select(
        position,
        "id",
        F.col("rating.rate").alias("rating_rate"),
        F.col("rating.count").alias("rating_count"),
    )


def decode_cart_items_text(df: DataFrame, position: str = POSITION) -> DataFrame:
    """One row per element of the decoded item list: ids, index and quantity."""
    items = df.select(
        position,
        F.col("id").alias("cart_id"),
        F.posexplode(decode_column(df, "products")).alias("item_index", "item"),
    )
    return items.select(
        position,
        "cart_id",
        "item_index",
        F.col("item.productId").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
    )


def decode_user_text(df: DataFrame, position: str = POSITION) -> DataFrame:
    """Per row: position, id and the name and address fields, decoded and flat."""
    decoded = df.select(position, "id", decode_column(df, "name"), decode_column(df, "address"))
    return decoded.select(
        position,
        "id",
        F.col("name.firstname").alias("firstname"),
        F.col("name.lastname").alias("lastname"),
        F.col("address.geolocation.lat").alias("lat"),
        F.col("address.geolocation.long").alias("long"),
        F.col("address.city").alias("city"),
        F.col("address.street").alias("street"),
        F.col("address.number").alias("number"),
        F.col("address.zipcode").alias("zipcode"),
    )

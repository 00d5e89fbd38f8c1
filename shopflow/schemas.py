"""Declared schemas of the raw, clean and warehouse layers.

Raw schemas follow the REST API's field names and order. Numbers inside nested
cells that may arrive quoted or fractional in text snapshots are decoded as
text first and cast afterwards (see ``shopflow.operators.decode``).
"""

from __future__ import annotations

from pyspark.sql import types as T

RATING = T.StructType(
    [
        T.StructField("rate", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)

CART_ITEM = T.StructType(
    [
        T.StructField("productId", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)

GEOLOCATION = T.StructType(
    [
        T.StructField("lat", T.StringType()),
        T.StructField("long", T.StringType()),
    ]
)

ADDRESS = T.StructType(
    [
        T.StructField("geolocation", GEOLOCATION),
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("zipcode", T.StringType()),
    ]
)

NAME = T.StructType(
    [
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("rating", RATING),
    ]
)

RAW_CARTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("products", T.ArrayType(CART_ITEM)),
        T.StructField("__v", T.LongType()),
    ]
)

RAW_USERS = T.StructType(
    [
        T.StructField("address", ADDRESS),
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("password", T.StringType()),
        T.StructField("name", NAME),
        T.StructField("phone", T.StringType()),
        T.StructField("__v", T.LongType()),
    ]
)

# Nested columns of each raw entity; text snapshots hold these as literal text.
NESTED_COLUMNS = {
    "products": ("rating",),
    "carts": ("products",),
    "users": ("address", "name"),
}

RAW_SCHEMAS = {"products": RAW_PRODUCTS, "carts": RAW_CARTS, "users": RAW_USERS}

CLEAN_PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("rating_rate", T.DoubleType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("price_tier", T.StringType()),
        T.StructField("high_rated", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CLEAN_CARTS = T.StructType(
    [
        T.StructField("cart_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CLEAN_USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("password", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CLEAN_SCHEMAS = {"products": CLEAN_PRODUCTS, "carts": CLEAN_CARTS, "users": CLEAN_USERS}

# Declared warehouse columns, in table order. Products put category before
# description; users leave out the password.
WAREHOUSE_COLUMNS = {
    "products": (
        "id",
        "title",
        "price",
        "category",
        "description",
        "image",
        "rating_rate",
        "rating_count",
        "price_tier",
        "high_rated",
        "loaded_at",
    ),
    "carts": ("cart_id", "user_id", "date", "product_id", "quantity", "loaded_at"),
    "users": (
        "id",
        "email",
        "username",
        "full_name",
        "city",
        "zipcode",
        "phone",
        "loaded_at",
    ),
}


def warehouse_schema(entity: str) -> T.StructType:
    """Schema of a declared warehouse table, taken from the clean schema."""
    clean = CLEAN_SCHEMAS[entity]
    return T.StructType([clean[name] for name in WAREHOUSE_COLUMNS[entity]])


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

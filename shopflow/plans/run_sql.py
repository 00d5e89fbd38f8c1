"""Expected-result SQL (DuckDB dialect) for the writing jobs in ``shopflow.plans.runs``.

Each constant states what the job of the same name returns, over the raw shop
tables registered as views under their own names. Jobs whose result depends
on file paths, or is approximate, have no constant here.
"""

from __future__ import annotations

from .job_sql import (
    CLEAN_PRODUCTS_CTE,
    CLEAN_USERS_CTE,
    LINE_ITEMS_CTE,
    LOADED_AT,
    _LATEST_CARTS,
    _RATE,
    _nan_null,
    _round_cents,
    _strip,
    _tier,
)

EARLIER_LOADED_AT = "TIMESTAMP '2024-12-01 06:00:00'"

_COUNTS = f"""
WITH {CLEAN_PRODUCTS_CTE}, {LINE_ITEMS_CTE}, {CLEAN_USERS_CTE},
counts AS (
    SELECT 'products' AS entity, (SELECT count(*) FROM clean_products) AS rows, 1 AS o
    UNION ALL SELECT 'carts', (SELECT count(*) FROM line_items), 2
    UNION ALL SELECT 'users', (SELECT count(*) FROM clean_users), 3
)"""

DIRECT_ETL = _COUNTS + " SELECT entity AS table_name, rows FROM counts ORDER BY o"

STAGE_ROW_COUNTS = f"""{_COUNTS},
sources AS (
    SELECT 'products' AS entity, (SELECT count(*) FROM shop_products) AS rows, 1 AS o
    UNION ALL SELECT 'carts', (SELECT count(*) FROM shop_carts), 2
    UNION ALL SELECT 'users', (SELECT count(*) FROM shop_users), 3
)
SELECT 'extract' AS stage, entity, rows FROM sources
UNION ALL SELECT 'transform', entity, rows FROM counts
UNION ALL SELECT 'load', entity, rows FROM counts"""

EXTRACT_SNAPSHOT = """
SELECT 'products' AS entity, count(*) AS rows FROM shop_products
UNION ALL SELECT 'carts', count(*) FROM shop_carts
UNION ALL SELECT 'users', count(*) FROM shop_users"""

RAW_SNAPSHOT_ROUNDTRIP = """
SELECT entity, rows AS rows_written, rows AS rows_read, CAST(0 AS BIGINT) AS mismatched FROM (
    SELECT 'products' AS entity, count(*) AS rows FROM shop_products
    UNION ALL SELECT 'carts', count(*) FROM shop_carts
    UNION ALL SELECT 'users', count(*) FROM shop_users
)"""

CLEAN_SNAPSHOT_ROUNDTRIP = (
    _COUNTS
    + " SELECT entity, rows AS rows_written, rows AS rows_read, CAST(0 AS BIGINT) AS mismatched"
    + " FROM counts"
)

AUDIT_STAMP = f"""
WITH {CLEAN_PRODUCTS_CTE}, {LINE_ITEMS_CTE}, {CLEAN_USERS_CTE}
SELECT 'products' AS table_name, count(DISTINCT loaded_at) AS distinct_loaded_at,
       max(loaded_at) AS loaded_at FROM clean_products
UNION ALL SELECT 'carts', count(DISTINCT loaded_at), max(loaded_at) FROM line_items
UNION ALL SELECT 'users', count(DISTINCT loaded_at), max(loaded_at) FROM clean_users"""

WAREHOUSE_SCAN = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT id, title, price, category, description, image, rating_rate, rating_count, price_tier,
       high_rated, loaded_at
FROM clean_products"""

WAREHOUSE_WRITE_MODES = f"""
WITH {CLEAN_PRODUCTS_CTE}, n AS (SELECT count(*) AS n FROM clean_products)
SELECT 'replace' AS mode, n AS rows_after, false AS second_write_failed FROM n
UNION ALL SELECT 'append', 2 * n, false FROM n
UNION ALL SELECT 'fail', n, true FROM n"""

JDBC_WAREHOUSE_ROUNDTRIP = f"WITH {LINE_ITEMS_CTE} SELECT * FROM line_items"

DUPLICATE_PRODUCT_IDS = """
SELECT id, count(*) AS rows, count(DISTINCT src_pos) AS versions, count(DISTINCT title) AS titles,
       min(src_pos) AS kept_src_pos
FROM shop_products GROUP BY id HAVING count(*) > 1 ORDER BY id"""


def _findings(rows_cte: str, rules: dict[str, str]) -> str:
    checks = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules.items())
    return f"""
{rows_cte}
SELECT DISTINCT src_pos, id, rule FROM (
    SELECT src_pos, id, unnest(list_filter([{checks}], lambda x: x IS NOT NULL)) AS rule FROM checked
)"""


def _blank(expr: str) -> str:
    return f"({expr} IS NULL OR {_strip(expr)} = '')"


_PRODUCT_ROWS = """
WITH firsts AS (SELECT id, min(src_pos) AS first_pos FROM shop_products GROUP BY id),
checked AS (SELECT p.*, p.src_pos > f.first_pos AS dup FROM shop_products p JOIN firsts f USING (id))"""

VALIDATE_PRODUCTS = _findings(
    _PRODUCT_ROWS,
    {
        "duplicate_id": "dup",
        "missing_title": _blank("title"),
        "missing_category": _blank("category"),
        "missing_price": f"({_nan_null('price')} IS NULL)",
        "price_out_of_range": f"({_nan_null('price')} IS NOT NULL AND "
        f"({_round_cents('price')} <= 0 OR {_round_cents('price')} > 999))",
        "missing_rating": f"(rating IS NULL OR {_RATE} IS NULL)",
        "rating_out_of_range": f"({_RATE} < 0 OR {_RATE} > 5)",
    },
)

_USER_ROWS = """
WITH firsts AS (SELECT id, min(src_pos) AS first_pos FROM shop_users GROUP BY id),
checked AS (SELECT u.*, u.src_pos > f.first_pos AS dup FROM shop_users u JOIN firsts f USING (id))"""

VALIDATE_USERS = _findings(
    _USER_ROWS,
    {
        "duplicate_id": "dup",
        "missing_email": _blank("email"),
        "bad_email": f"(NOT {_blank('email')} AND NOT regexp_full_match({_strip('email')}, '[^@]+@[^@]+'))",
        "missing_name": "(name IS NULL OR name.firstname IS NULL OR name.lastname IS NULL)",
        "missing_city": "(address IS NULL OR address.city IS NULL)",
        "bad_zipcode": "(address.zipcode IS NULL OR "
        "NOT regexp_full_match(address.zipcode, '[0-9]{5}(-[0-9]{4})?'))",
    },
)

_CART_ROWS = """
WITH product_ids AS (SELECT DISTINCT id FROM shop_products),
user_ids AS (SELECT DISTINCT id FROM shop_users),
unknown_items AS (
    SELECT DISTINCT src_pos FROM (SELECT src_pos, unnest(products).productId AS pid FROM shop_carts)
    WHERE pid NOT IN (SELECT id FROM product_ids)
),
checked AS (
    SELECT c.*, src_pos IN (SELECT src_pos FROM unknown_items) AS unknown_product,
           userId NOT IN (SELECT id FROM user_ids) AS unknown_user
    FROM shop_carts c
)"""

VALIDATE_CARTS = _findings(
    _CART_ROWS,
    {
        "no_items": "(products IS NULL OR len(products) = 0)",
        "bad_quantity": "coalesce(len(list_filter(products, lambda x: x.quantity <> floor(x.quantity) "
        "OR x.quantity <= 0)) > 0, false)",
        "duplicate_item": "coalesce(len(list_distinct(list_transform(products, lambda x: x.productId))) "
        "< len(products), false)",
        "date_after_fetch": "CAST(date AS TIMESTAMPTZ) > fetched_at",
        "unknown_product": "unknown_product",
        "unknown_user": "unknown_user",
    },
)

MERGE_USERS_INTO_WAREHOUSE = f"""
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos DESC) AS rn FROM shop_users
    ) WHERE rn = 1
),
{CLEAN_USERS_CTE.replace('FROM shop_users', 'FROM latest')}
SELECT id, email, username, full_name, city, zipcode, phone, loaded_at FROM clean_users"""

MERGE_CARTS_INTO_WAREHOUSE = f"""
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos DESC) AS rn FROM shop_carts
    ) WHERE rn = 1
),
{LINE_ITEMS_CTE.replace('FROM shop_carts', 'FROM latest')}
SELECT * FROM line_items"""

# Ratings of the earlier run are literal text holding only numbers, quoted
# numbers and None, so swapping quotes gives JSON.
_RATING_JSON = "json(replace(replace(rating, '''', '\"'), 'None', 'null'))"

_EARLIER_CTE = f"""
earlier_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos) AS rn FROM product_snapshot
    ) WHERE rn = 1
),
earlier_decoded AS (
    SELECT *, CAST(json_extract_string({_RATING_JSON}, '$.rate') AS DOUBLE) AS rate,
           CAST(json_extract_string({_RATING_JSON}, '$.count') AS BIGINT) AS cnt
    FROM earlier_first
),
earlier AS (
    SELECT id,
           {_strip('title')} AS title,
           {_round_cents('price')} AS price,
           description,
           lower({_strip('category')}) AS category,
           image,
           {_nan_null("rate")} AS rating_rate,
           cnt AS rating_count,
           {_tier(_round_cents('price'))} AS price_tier,
           coalesce({_nan_null("rate")} >= 4.0, false) AS high_rated,
           {EARLIER_LOADED_AT} AS loaded_at
    FROM earlier_decoded
)"""

DECODE_RATING_TEXT = f"""
SELECT src_pos, id, CAST(json_extract_string({_RATING_JSON}, '$.rate') AS DOUBLE) AS rating_rate,
       CAST(json_extract_string({_RATING_JSON}, '$.count') AS BIGINT) AS rating_count
FROM product_snapshot"""

MERGE_PRODUCTS_RUNS = f"""
WITH {CLEAN_PRODUCTS_CTE}, {_EARLIER_CTE}
SELECT * FROM clean_products
UNION ALL SELECT * FROM earlier WHERE id NOT IN (SELECT id FROM clean_products)"""

PRODUCT_CHANGES = f"""
WITH {CLEAN_PRODUCTS_CTE}, {_EARLIER_CTE}
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added'
            WHEN n.id IS NULL THEN 'removed'
            WHEN o.title IS NOT DISTINCT FROM n.title AND o.price IS NOT DISTINCT FROM n.price
                 AND o.category IS NOT DISTINCT FROM n.category THEN 'same'
            ELSE 'changed' END AS change,
       o.price AS old_price, n.price AS new_price
FROM earlier o FULL OUTER JOIN clean_products n ON o.id = n.id
ORDER BY id"""

# Line items in a cart snapshot: one per productId key in its literal text.
_ITEMS_IN_TEXT = "(length(products) - length(replace(products, '''productId''', ''))) // 11"

TRANSFORM_SNAPSHOT = f"""
SELECT 'products' AS entity, count(DISTINCT id) AS rows FROM product_snapshot
UNION ALL SELECT 'carts', CAST(coalesce(sum({_ITEMS_IN_TEXT}), 0) AS BIGINT) FROM cart_snapshot
UNION ALL SELECT 'users', count(*) FROM user_snapshot"""

LOAD_WAREHOUSE = TRANSFORM_SNAPSHOT.replace("'products' AS entity", "'products' AS table_name")

# Item lists of the earlier cart run hold only keys and numbers, so swapping
# quotes gives JSON.
DECODE_CART_ITEMS_TEXT = """
WITH decoded AS (
    SELECT src_pos, id,
           from_json(replace(products, '''', '"'), '[{"productId": "BIGINT", "quantity": "DOUBLE"}]')
               AS items
    FROM cart_snapshot
)
SELECT src_pos, id AS cart_id, CAST(idx AS INTEGER) AS item_index, item.productId AS product_id,
       item.quantity AS quantity
FROM (SELECT src_pos, id, unnest(items) AS item, unnest(range(len(items))) AS idx FROM decoded)"""


REFRESH_NAMED_WAREHOUSE = f"""
SELECT 'earlier' AS run, table_name, rows, CASE WHEN rows > 0 THEN {EARLIER_LOADED_AT} END AS loaded_at FROM ({LOAD_WAREHOUSE})
UNION ALL
SELECT 'current', table_name, rows, CASE WHEN rows > 0 THEN {LOADED_AT} END FROM ({DIRECT_ETL})"""

SALES_TABLE = f"""
WITH {CLEAN_PRODUCTS_CTE}, {_LATEST_CARTS},
cities AS (SELECT id, arg_max(row(address.city), src_pos) AS city FROM shop_users GROUP BY id),
items AS (SELECT id, userId, date, unnest(products) AS item, unnest(range(len(products))) AS place FROM latest)
SELECT i.id AS cart_id, CAST(place AS INTEGER) AS item_index, userId AS user_id, CAST(date AS TIMESTAMPTZ) AS date,
       item.productId AS product_id, CAST(trunc(item.quantity) AS BIGINT) AS quantity,
       title, category, price_tier, price, city[1] AS city, CAST(trunc(item.quantity) AS BIGINT) * price AS amount
FROM items i LEFT JOIN clean_products p ON p.id = item.productId LEFT JOIN cities c ON c.id = userId"""

CUSTOMER_SEGMENTS = f"""
WITH {CLEAN_PRODUCTS_CTE}, {_LATEST_CARTS},
filled AS (SELECT * FROM latest WHERE len(products) > 0),
spent AS (
    SELECT userId, sum(CAST(trunc(item.quantity) AS BIGINT) * CAST(round_even(price * 100, 0) AS BIGINT)) AS cents
    FROM (SELECT userId, unnest(products) AS item FROM filled) JOIN clean_products p ON p.id = item.productId GROUP BY userId),
totals AS (
    SELECT userId AS user_id, max(CAST(date AS TIMESTAMPTZ)) AS last_cart, count(*) AS carts,
           CAST(coalesce(any_value(cents), 0) AS BIGINT) AS spent_cents
    FROM filled LEFT JOIN spent USING (userId) GROUP BY userId)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_cart) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY carts) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent_cents) - 1) // count(*) OVER () AS INTEGER) AS spending
FROM totals"""

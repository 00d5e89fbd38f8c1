"""Expected-result SQL (DuckDB dialect) for the jobs in ``shopflow.plans.jobs``.

Each constant states, over the raw shop tables registered as views under their
own names, what the job of the same name returns. The tests run both and
compare the rows. The SQL shares the cleaning rules through the common table
expressions below; it is a second, independent statement of the rules, not a
translation of the Spark code.
"""

from __future__ import annotations

# Load time the jobs stamp on clean rows (``jobs.RUN_LOADED_AT``).
LOADED_AT = "TIMESTAMP '2025-01-01 06:00:00'"

# The white space characters stripped from text, as DuckDB chr() calls: the
# Unicode White_Space characters and U+001C-U+001F.
_WS_CODES = (
    [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760]
    + list(range(8192, 8203))
    + [8232, 8233, 8239, 8287, 12288]
)
WS = "(" + " || ".join(f"chr({c})" for c in _WS_CODES) + ")"


def _strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def _nan_null(expr: str) -> str:
    """The double with NaN made null (DuckDB's isnan() misses some NaNs)."""
    return f"(CASE WHEN isfinite({expr}) OR isinf({expr}) THEN {expr} END)"


def _round_cents(expr: str) -> str:
    return f"(round_even({_nan_null(expr)} * 100, 0) / 100)"


def _tier(expr: str) -> str:
    return (
        f"CASE WHEN {expr} > 0 AND {expr} <= 20 THEN 'Budget' "
        f"WHEN {expr} > 20 AND {expr} <= 50 THEN 'Mid' "
        f"WHEN {expr} > 50 AND {expr} <= 100 THEN 'Premium' "
        f"WHEN {expr} > 100 AND {expr} <= 999 THEN 'Luxury' END"
    )


_RATE = _nan_null("rating.rate")

FIRST_PRODUCTS_CTE = """
first_products AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos) AS rn FROM shop_products
    ) WHERE rn = 1
)"""

CLEAN_PRODUCTS_CTE = f"""{FIRST_PRODUCTS_CTE},
clean_products AS (
    SELECT id,
           {_strip('title')} AS title,
           {_round_cents('price')} AS price,
           description,
           lower({_strip('category')}) AS category,
           image,
           {_RATE} AS rating_rate,
           rating.count AS rating_count,
           {_tier(_round_cents('price'))} AS price_tier,
           coalesce({_RATE} >= 4.0, false) AS high_rated,
           {LOADED_AT} AS loaded_at
    FROM first_products
)"""

LINE_ITEMS_CTE = f"""
cart_items AS (
    SELECT id, userId, date, unnest(products) AS item FROM shop_carts
),
line_items AS (
    SELECT id AS cart_id,
           userId AS user_id,
           CAST(date AS TIMESTAMPTZ) AS date,
           item.productId AS product_id,
           CAST(trunc(item.quantity) AS BIGINT) AS quantity,
           {LOADED_AT} AS loaded_at
    FROM cart_items
)"""

CLEAN_USERS_CTE = f"""
clean_users AS (
    SELECT id,
           {_strip('lower(email)')} AS email,
           {_strip('username')} AS username,
           password,
           phone,
           CASE WHEN name IS NULL THEN NULL ELSE
               coalesce(name.firstname, 'None') || ' ' || coalesce(name.lastname, 'None') END
               AS full_name,
           address.city AS city,
           address.zipcode AS zipcode,
           {LOADED_AT} AS loaded_at
    FROM shop_users
)"""

_MEAN = "sum(CAST(round_even(price * 100, 0) AS BIGINT)) / count(price) / 100.0"

ROUND_PRICE = f"SELECT src_pos, id, {_round_cents('price')} AS price FROM shop_products"

PRICE_TIER = f"""
SELECT src_pos, id, {_round_cents('price')} AS price, {_tier(_round_cents('price'))} AS price_tier
FROM shop_products"""

FLATTEN_RATING = """
SELECT id, title, price, description, category, image, src_pos,
       rating.rate AS rating_rate, rating.count AS rating_count
FROM shop_products"""

HIGH_RATED_FLAG = f"""
SELECT src_pos, id, {_RATE} AS rating_rate, coalesce({_RATE} >= 4.0, false) AS high_rated
FROM shop_products"""

NORMALIZE_PRODUCT_TEXT = f"""
SELECT src_pos, id, {_strip('title')} AS title, lower({_strip('category')}) AS category
FROM shop_products"""

NORMALIZE_USER_TEXT = f"""
SELECT src_pos, id, {_strip('lower(email)')} AS email, {_strip('username')} AS username
FROM shop_users"""

FLATTEN_USER = """
SELECT src_pos, id,
       CASE WHEN name IS NULL THEN NULL ELSE
           coalesce(name.firstname, 'None') || ' ' || coalesce(name.lastname, 'None') END
           AS full_name,
       address.city AS city, address.zipcode AS zipcode
FROM shop_users"""

DEDUP_PRODUCTS_KEEP_FIRST = f"""
WITH {FIRST_PRODUCTS_CTE}
SELECT id, title, price, description, category, image, rating, src_pos FROM first_products"""

EXPLODE_CART_ITEMS = """
SELECT src_pos, CAST(pos - 1 AS INTEGER) AS item_index, id AS cart_id, userId AS user_id, date,
       item.productId AS product_id, item.quantity AS quantity
FROM (SELECT src_pos, id, userId, date,
             unnest(products) AS item, unnest(range(1, len(products) + 1)) AS pos
      FROM shop_carts)"""

CART_CASTS = """
SELECT src_pos, CAST(pos - 1 AS INTEGER) AS item_index, CAST(date AS TIMESTAMPTZ) AS date,
       CAST(trunc(item.quantity) AS BIGINT) AS quantity
FROM (SELECT src_pos, date, unnest(products) AS item, unnest(range(1, len(products) + 1)) AS pos
      FROM shop_carts)"""

LATEST_CART_VERSIONS = """
SELECT id, userId, date, products, __v, fetched_at, src_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos DESC) AS rn FROM shop_carts
) WHERE rn = 1"""

CLEAN_PRODUCTS = f"WITH {CLEAN_PRODUCTS_CTE} SELECT * FROM clean_products"

CART_LINE_ITEMS = f"WITH {LINE_ITEMS_CTE} SELECT * FROM line_items"

CLEAN_USERS = f"WITH {CLEAN_USERS_CTE} SELECT * FROM clean_users"

KPI_SUMMARY = f"""
WITH {CLEAN_PRODUCTS_CTE}, {LINE_ITEMS_CTE}, {CLEAN_USERS_CTE},
p AS (SELECT count(*) AS total_products, {_MEAN} AS avg_product_price FROM clean_products)
SELECT total_products,
       (SELECT count(*) FROM line_items) AS total_orders,
       (SELECT count(*) FROM clean_users) AS total_users,
       avg_product_price,
       CASE WHEN avg_product_price IS NULL THEN NULL
            ELSE '$' || printf('%.2f', avg_product_price) END AS avg_product_price_label
FROM p"""

TABLE_ROW_COUNTS = f"""
WITH {CLEAN_PRODUCTS_CTE}, {LINE_ITEMS_CTE}, {CLEAN_USERS_CTE}
SELECT 'products' AS table_name, count(*) AS rows FROM clean_products
UNION ALL SELECT 'carts', count(*) FROM line_items
UNION ALL SELECT 'users', count(*) FROM clean_users"""

MEAN_PRICE = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT {_MEAN} AS mean_price, count(price) AS priced FROM clean_products"""

CURRENCY_LABEL = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT id, price, CASE WHEN price IS NULL THEN NULL ELSE '$' || printf('%.2f', price) END
       AS price_label
FROM clean_products"""

TITLE_LABELS = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT id, substring(title, 1, 30) || '...' AS title_short, substring(title, 1, 30) AS title_cut
FROM clean_products"""

PRODUCTS_BY_CATEGORY = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT category, count(*) AS count FROM clean_products
WHERE category IS NOT NULL GROUP BY category ORDER BY category"""

PRICE_TIER_DISTRIBUTION = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT price_tier AS tier, count(*) AS count FROM clean_products
WHERE price_tier IS NOT NULL GROUP BY price_tier ORDER BY count DESC, tier"""

CATEGORY_TIER_COUNTS = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT category, price_tier, count(*) AS count FROM clean_products
WHERE category IS NOT NULL AND price_tier IS NOT NULL
GROUP BY category, price_tier ORDER BY category, price_tier"""

HIGH_RATED_SHARE_BY_CATEGORY = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT category, count(*) AS products, count(*) FILTER (WHERE high_rated) AS high_rated,
       count(*) FILTER (WHERE high_rated) / count(*) AS share
FROM clean_products WHERE category IS NOT NULL GROUP BY category ORDER BY category"""

TOP_RATED_PRODUCTS = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT substring(title, 1, 30) || '...' AS title, rating_rate, price, category
FROM clean_products ORDER BY rating_rate DESC NULLS LAST, id LIMIT 10"""

AVG_PRICE_BY_CATEGORY = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT category, {_MEAN} AS price FROM clean_products
WHERE category IS NOT NULL GROUP BY category ORDER BY category"""

UNITS_BY_PRODUCT = f"""
WITH {CLEAN_PRODUCTS_CTE}, {LINE_ITEMS_CTE},
totals AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity
           FROM line_items GROUP BY product_id)
SELECT t.product_id, t.quantity, p.id, substring(p.title, 1, 30) AS title
FROM totals t JOIN clean_products p ON t.product_id = p.id
ORDER BY t.quantity DESC, t.product_id"""

PRODUCT_LISTING = f"""
WITH {CLEAN_PRODUCTS_CTE}
SELECT id, title, category, price, price_tier, rating_rate, high_rated FROM clean_products
ORDER BY price DESC NULLS LAST, id"""

UNITS_BY_CATEGORY = f"""
WITH {CLEAN_PRODUCTS_CTE}, {LINE_ITEMS_CTE}
SELECT p.category, count(*) AS line_items, CAST(sum(l.quantity) AS BIGINT) AS units
FROM line_items l JOIN clean_products p ON l.product_id = p.id
WHERE p.category IS NOT NULL GROUP BY p.category ORDER BY p.category"""

UNITS_BY_PRICE_TIER = f"""
WITH {CLEAN_PRODUCTS_CTE}, {LINE_ITEMS_CTE}
SELECT p.price_tier, count(*) AS line_items, CAST(sum(l.quantity) AS BIGINT) AS units
FROM line_items l JOIN clean_products p ON l.product_id = p.id
WHERE p.price_tier IS NOT NULL GROUP BY p.price_tier ORDER BY units DESC, p.price_tier"""

UNITS_BY_DAY = f"""
WITH {LINE_ITEMS_CTE}
SELECT CAST(timezone('UTC', date) AS DATE) AS day, count(DISTINCT cart_id) AS carts,
       count(*) AS line_items, CAST(sum(quantity) AS BIGINT) AS units
FROM line_items GROUP BY 1 ORDER BY 1"""

USER_ACTIVITY = f"""
WITH {LINE_ITEMS_CTE}
SELECT user_id, count(DISTINCT cart_id) AS carts, count(*) AS line_items,
       CAST(sum(quantity) AS BIGINT) AS units, min(date) AS first_cart, max(date) AS last_cart
FROM line_items GROUP BY user_id"""

UNITS_BY_CITY = f"""
WITH {LINE_ITEMS_CTE},
latest_users AS (
    SELECT id, address.city AS city FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos DESC) AS rn FROM shop_users
    ) WHERE rn = 1
)
SELECT u.city, count(DISTINCT l.user_id) AS buyers, CAST(sum(l.quantity) AS BIGINT) AS units
FROM line_items l JOIN latest_users u ON l.user_id = u.id
WHERE u.city IS NOT NULL GROUP BY u.city ORDER BY u.city"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {CLEAN_PRODUCTS_CTE}, {LINE_ITEMS_CTE},
totals AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units
           FROM line_items GROUP BY product_id),
ranked AS (
    SELECT p.category, t.product_id, t.units,
           CAST(row_number() OVER (PARTITION BY p.category
                                   ORDER BY t.units DESC, t.product_id) AS INTEGER) AS rank
    FROM totals t JOIN clean_products p ON t.product_id = p.id
    WHERE p.category IS NOT NULL
)
SELECT category, rank, product_id, units FROM ranked WHERE rank <= 3 ORDER BY category, rank"""

ORPHAN_CART_ITEMS = f"""
WITH {LINE_ITEMS_CTE}
SELECT product_id, count(*) AS line_items, count(DISTINCT cart_id) AS carts,
       CAST(sum(quantity) AS BIGINT) AS units
FROM line_items
WHERE product_id NOT IN (SELECT id FROM shop_products)
GROUP BY product_id ORDER BY product_id"""

UNKNOWN_CART_USERS = """
SELECT userId, count(*) AS cart_rows, count(DISTINCT id) AS carts FROM shop_carts
WHERE userId NOT IN (SELECT id FROM shop_users)
GROUP BY userId ORDER BY userId"""

CART_SIZE_DISTRIBUTION = """
SELECT items, count(*) AS carts FROM (
    SELECT DISTINCT src_pos, CAST(coalesce(len(products), 0) AS INTEGER) AS items FROM shop_carts
) GROUP BY items ORDER BY items"""

REPEATED_PRODUCTS_IN_CART = """
WITH rows_once AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY src_pos) AS rn FROM shop_carts
    ) WHERE rn = 1
),
items AS (SELECT src_pos, id, unnest(products) AS item FROM rows_once)
SELECT src_pos, id AS cart_id, item.productId AS product_id, count(*) AS times,
       sum(item.quantity) AS quantity
FROM items GROUP BY src_pos, id, item.productId HAVING count(*) > 1
ORDER BY src_pos, product_id"""

REVENUE_BY_CATEGORY = f"""
WITH {CLEAN_PRODUCTS_CTE}, {LINE_ITEMS_CTE},
totals AS (SELECT product_id, sum(quantity) AS units FROM line_items GROUP BY product_id)
SELECT p.category, CAST(sum(t.units) AS BIGINT) AS units,
       CAST(sum(t.units * CAST(round_even(p.price * 100, 0) AS BIGINT)) AS DOUBLE) / 100.0 AS revenue
FROM totals t JOIN clean_products p ON t.product_id = p.id
WHERE p.category IS NOT NULL GROUP BY p.category ORDER BY revenue DESC, p.category"""

FETCH_DELAY_BANDS = """
WITH rows_once AS (
    SELECT DISTINCT src_pos,
           CAST(floor((epoch_us(fetched_at) - epoch_us(CAST(date AS TIMESTAMPTZ))) / 86400000000.0)
                AS BIGINT) AS days
    FROM shop_carts
)
SELECT CASE WHEN days < 0 THEN 'before_cart_time' WHEN days < 4 THEN '0-3 days'
            WHEN days < 60 THEN '4-59 days' ELSE '60+ days' END AS band,
       count(*) AS carts, max(days) AS max_days
FROM rows_once GROUP BY 1 ORDER BY 1"""

REVENUE_BY_DAY = f"""
WITH {CLEAN_PRODUCTS_CTE}, {LINE_ITEMS_CTE},
per_day AS (
    SELECT CAST(timezone('UTC', date) AS DATE) AS day, product_id, sum(quantity) AS units
    FROM line_items GROUP BY 1, 2
)
SELECT d.day, CAST(sum(d.units) AS BIGINT) AS units,
       CAST(sum(d.units * CAST(round_even(p.price * 100, 0) AS BIGINT)) AS DOUBLE) / 100.0 AS revenue
FROM per_day d JOIN clean_products p ON d.product_id = p.id
WHERE p.price IS NOT NULL GROUP BY d.day ORDER BY d.day"""


_LATEST_CARTS = f"latest AS ({LATEST_CART_VERSIONS})"
_MONTH = "CAST(date_trunc('month', CAST(date AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS DATE)"

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_LATEST_CARTS},
held AS (
    SELECT DISTINCT cart, product FROM (SELECT id AS cart, unnest(products).productId AS product FROM latest)
    WHERE product IN (SELECT id FROM shop_products)),
n AS (SELECT product, count(*) AS carts FROM held GROUP BY product),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS carts
    FROM held a JOIN held b ON a.cart = b.cart AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, pairs.carts, a.carts AS carts_a, b.carts AS carts_b,
       CAST(pairs.carts AS DOUBLE) * (SELECT count(DISTINCT cart) FROM held) / (CAST(a.carts AS DOUBLE) * b.carts) AS lift
FROM pairs JOIN n a ON a.product = product_a JOIN n b ON b.product = product_b"""

COHORT_RETENTION = f"""
WITH {_LATEST_CARTS},
active AS (SELECT DISTINCT userId, {_MONTH} AS month FROM latest WHERE len(products) > 0),
cohorts AS (SELECT userId, min(month) AS cohort FROM active GROUP BY userId),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM cohorts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, count(*) AS active_users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS share
FROM active JOIN cohorts USING (userId) JOIN sizes USING (cohort) GROUP BY cohort, month"""

CART_HISTORY = """
WITH deliveries AS (SELECT DISTINCT ON (id, src_pos) * FROM shop_carts),
compared AS (
    SELECT *, lag(src_pos) OVER w IS NULL OR userId IS DISTINCT FROM lag(userId) OVER w
        OR date IS DISTINCT FROM lag(date) OVER w OR __v IS DISTINCT FROM lag(__v) OVER w
        OR products IS DISTINCT FROM lag(products) OVER w AS starts
    FROM deliveries WINDOW w AS (PARTITION BY id ORDER BY src_pos))
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, userId, date, products, __v,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM compared WHERE starts WINDOW w AS (PARTITION BY id ORDER BY src_pos)"""

MONTH_CLOSE_SALES = f"""
WITH {_LATEST_CARTS},
months AS (SELECT DISTINCT {_MONTH} AS month FROM shop_carts),
at_close AS (
    SELECT month, arg_max(c, c.src_pos) AS c FROM months JOIN shop_carts c
      ON c.fetched_at < CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' GROUP BY month, c.id),
closed AS (SELECT month, c.date AS date, unnest(c.products) AS item FROM at_close),
items AS (
    SELECT month, item.productId AS product_id, CAST(trunc(item.quantity) AS BIGINT) AS a, 0 AS b FROM closed WHERE month = {_MONTH}
    UNION ALL
    SELECT month, item.productId, 0, CAST(trunc(item.quantity) AS BIGINT)
    FROM (SELECT {_MONTH} AS month, unnest(products) AS item FROM latest))
SELECT month, product_id, CAST(sum(a) AS BIGINT) AS units_at_close, CAST(sum(b) AS BIGINT) AS units_now
FROM items GROUP BY month, product_id"""

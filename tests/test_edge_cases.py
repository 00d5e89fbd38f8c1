"""Cleaning rules on small made-up rows, including the odd cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow import schemas as S
from shopflow.functions.literals import decode_literal, encode_literal
from shopflow.functions.numbers import currency_label, high_rated, price_tier, round_cents
from shopflow.functions.text import WHITESPACE, lower_strip, strip_lower, strip_space, title_cut, title_short
from shopflow.functions.times import parse_utc_instant
from shopflow.operators import carts as C
from shopflow.operators import products as P
from shopflow.operators import reports as R
from shopflow.operators import users as U
from shopflow.operators.decode import decode_nested

L = dt.datetime(2025, 1, 1, 6, 0, 0)


def _values(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_round_cents_ties_to_even_on_the_binary_value(spark):
    got = _values(spark, [0.125, 1.015, 2.675, 8.345, 20.004, -3.456, None, math.nan], T.DoubleType(), round_cents)
    assert got == [0.12, 1.01, 2.68, 8.35, 20.0, -3.46, None, None]


def test_price_tier_edges_and_rounding_first(spark):
    prices = [20.0, 20.01, 50.0, 50.01, 100.0, 100.01, 999.0, 0.004, 20.004, 999.004, 999.99, -5.0, 0.0, None, math.nan]
    got = _values(spark, prices, T.DoubleType(), lambda c: price_tier(round_cents(c)))
    assert got == [
        "Budget", "Mid", "Mid", "Premium", "Premium", "Luxury", "Luxury",
        None, "Budget", "Luxury", None, None, None, None, None,
    ]


def test_high_rated_flag_is_never_null(spark):
    assert _values(spark, [3.99, 4.0, None, math.nan], T.DoubleType(), high_rated) == [False, True, False, False]


def test_currency_label_rounds_exact_binary_value(spark):
    got = _values(spark, [2.675, 1234.565, 1234.5, -3.1, 0.125, None], T.DoubleType(), currency_label)
    assert got == ["$2.67", "$1234.57", "$1234.50", "$-3.10", "$0.12", None]


def test_strip_uses_every_python_space(spark):
    text = WHITESPACE + "A  b" + WHITESPACE
    assert text.strip() == "A  b"
    got = _values(spark, [text, "　x ", "   ", None], T.StringType(), strip_space)
    assert got == ["A  b", "x", "", None]
    assert _values(spark, ["\tA  B\n"], T.StringType(), strip_lower) == ["a  b"]


def test_lower_uses_full_case_mapping(spark):
    words = ["İstanbul", "ΟΔΟΣ", "Straße"]
    assert _values(spark, words, T.StringType(), lower_strip) == [w.lower() for w in words]


def test_titles_cut_by_code_points(spark):
    title = "😀" * 40
    assert _values(spark, [title], T.StringType(), title_cut) == ["😀" * 30]
    assert _values(spark, ["Hat", None], T.StringType(), title_short) == ["Hat...", None]


def test_utc_instants_and_bad_dates(spark):
    got = _values(
        spark,
        ["2021-05-06T00:00:00.000Z", "2024-03-02T13:04:55Z", "2024-03-02T13:04:55.120Z"],
        T.StringType(),
        parse_utc_instant,
    )
    assert got == [
        dt.datetime(2021, 5, 6),
        dt.datetime(2024, 3, 2, 13, 4, 55),
        dt.datetime(2024, 3, 2, 13, 4, 55, 120000),
    ]
    for bad in ["zz", "2024-03-02T13:04:55", "2024-03-02T13:04:55Z\n"]:
        with pytest.raises(Exception):
            _values(spark, [bad], T.StringType(), parse_utc_instant)


def _with_position(schema):
    return T.StructType(list(schema.fields) + [T.StructField("src_pos", T.LongType())])


def _products(spark, rows):
    return spark.createDataFrame(rows, _with_position(S.RAW_PRODUCTS))


def test_keep_first_survives_any_split(spark):
    rows = [(7, "z", 1.0, "d", "c", "i", (4.0, 1), 1), (7, "a", 2.0, "d", "c", "i", (4.0, 1), 5)]
    df = _products(spark, rows)
    for parts in (1, 2, 7):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        out = P.clean_products(shuffled, L).collect()
        assert [r.title for r in out] == ["z"]


def test_clean_products_rules(spark):
    rows = [
        (1, "\tHat  ", 1.015, "desc", " Audio\n", "img", (math.nan, 3), 1),
        (2, None, math.nan, None, None, "img", None, 2),
        (3, "Cap", 20.004, "", "İ", "img", (4.0, None), 3),
    ]
    out = {r.id: r for r in P.clean_products(_products(spark, rows), L).collect()}
    assert out[1].title == "Hat" and out[1].price == 1.01 and out[1].category == "audio"
    assert out[1].rating_rate is None and out[1].rating_count == 3 and out[1].high_rated is False
    assert out[2].price is None and out[2].price_tier is None and out[2].rating_rate is None
    assert out[3].price_tier == "Budget" and out[3].high_rated is True and out[3].category == "İ".lower()
    assert {r.loaded_at for r in out.values()} == {L}


def _carts(spark, rows):
    return spark.createDataFrame(rows, S.RAW_CARTS)


def test_line_items_unnest_and_truncate(spark):
    rows = [
        (1, 10, "2024-01-01T00:00:00.000Z", [], 0),
        (2, 11, "2024-01-01T10:00:00Z", [(5, 2.7), (5, -1.0), (6, 0.5)], 0),
        (3, 12, "2024-01-02T10:00:00Z", None, 0),
    ]
    out = C.cart_line_items(_carts(spark, rows), L).collect()
    assert [(r.cart_id, r.product_id, r.quantity) for r in out] == [(2, 5, 2), (2, 5, -1), (2, 6, 0)]
    kpi = R.kpi_summary(
        P.clean_products(_products(spark, [(5, "t", 1.0, "d", "c", "i", None, 1)]), L),
        C.cart_line_items(_carts(spark, rows), L),
        spark.createDataFrame([(1,)], "id long"),
    ).first()
    assert kpi.total_orders == 3


def test_missing_quantity_fails(spark):
    with pytest.raises(Exception):
        C.cart_line_items(_carts(spark, [(1, 1, "2024-01-01T00:00:00Z", [(5, None)], 0)]), L).collect()


def test_users_keep_repeats_and_write_missing_name_parts(spark):
    schema = _with_position(S.RAW_USERS)
    addr = ((None, None), "O'Fallon ", "st", 1, "01234")
    rows = [
        (addr, 1, " A@B.COM ", " ada ", "pw", ("ada", None), "1", 0, 1),
        (None, 1, None, None, "pw", None, "1", 1, 2),
    ]
    out = U.clean_users(spark.createDataFrame(rows, schema), L).collect()
    assert len(out) == 2
    assert out[0].full_name == "ada None" and out[0].email == "a@b.com" and out[0].username == "ada"
    assert out[0].city == "O'Fallon " and out[0].zipcode == "01234"
    assert out[1].full_name is None and out[1].city is None


def test_users_without_version_column(spark):
    schema = T.StructType([f for f in S.RAW_USERS.fields if f.name != "__v"])
    df = spark.createDataFrame([(None, 1, "e", "u", "p", None, "ph")], schema)
    assert U.clean_users(df, L, None).count() == 1


def test_top_rated_ties_by_id(spark):
    rows = [(i, f"t{i}", 1.0, "d", "c", "i", (5.0, 1), i) for i in range(12, 0, -1)]
    out = R.top_rated_products(P.clean_products(_products(spark, rows), L)).collect()
    assert [r.title for r in out] == [f"t{i}..." for i in range(1, 11)]


def test_mean_price_skips_missing(spark):
    rows = [(i, "t", p, "d", "c", "i", None, i) for i, p in enumerate([10.0, 20.0, None, math.nan])]
    out = R.mean_price(P.clean_products(_products(spark, rows), L)).first()
    assert out.mean_price == 15.0 and out.priced == 2


def test_null_category_counted_in_kpis_only(spark):
    rows = [(1, "t", 5.0, "d", None, "i", None, 1), (2, "t", 5.0, "d", "c", "i", None, 2)]
    clean = P.clean_products(_products(spark, rows), L)
    assert [r.category for r in R.products_by_category(clean).collect()] == ["c"]
    assert R.table_row_counts(clean, clean, clean).where("table_name = 'products'").first().rows == 2


def test_units_by_product_keeps_equal_cut_titles_apart(spark):
    prefix = "x" * 30
    prods = P.clean_products(
        _products(spark, [(1, prefix + "a", 1.0, "d", "c", "i", None, 1), (2, prefix + "b", 1.0, "d", "c", "i", None, 2), (3, "unsold", 1.0, "d", "c", "i", None, 3)]),
        L,
    )
    items = C.cart_line_items(
        _carts(spark, [(1, 1, "2024-01-01T00:00:00Z", [(1, 1.0), (2, 2.0), (-1, 5.0)], 0)]), L
    )
    out = R.units_by_product(items, prods).collect()
    assert [(r.product_id, r.quantity, r.title) for r in out] == [(2, 2, prefix), (1, 1, prefix)]


# Made-up literal text cells, as a staged run writes them.
LITERALS = [
    ("{'city': \"o'fallon\", 'zipcode': '01234'}", ("o'fallon", "01234")),
    ("{'city': 'None True', 'zipcode': None}", ("None True", None)),
    ("{'city': 'a\\tb\\xa0c\\u3000d', 'zipcode': 'x\\'y\"z'}", ("a\tb\xa0c　d", "x'y\"z")),
    ("{'city': \"\\U0001f600 \\\\ end\", 'zipcode': ''}", ("\U0001f600 \\ end", "")),
]


@pytest.mark.parametrize("text,expected", LITERALS)
def test_literal_text_decodes(spark, text, expected):
    schema = T.StructType([T.StructField("city", T.StringType()), T.StructField("zipcode", T.StringType())])
    row = spark.createDataFrame([(text,)], "t string").select(decode_literal("t", schema).alias("d")).first().d
    assert (row.city, row.zipcode) == expected


@pytest.mark.parametrize("bad", ["junk", "{'city': 'x'", "{'city': 'x',, }", "{'city': nan}"])
def test_malformed_literal_fails(spark, bad):
    schema = T.StructType([T.StructField("city", T.StringType())])
    with pytest.raises(Exception):
        spark.createDataFrame([(bad,)], "t string").select(decode_literal("t", schema)).collect()


def test_literal_round_trip_of_nested_values(spark):
    schema = S.RAW_USERS
    rows = [
        (((" 1.5", None), "o'f \"q\" \\ \n", None, 7, "00123"), 1, None, None, None, ("Zoë", None), "p", 0),
        (None, 2, None, None, None, None, "p", 0),
    ]
    df = spark.createDataFrame(rows, schema)
    text = df.select(*[encode_literal(c).alias(c) if c in ("address", "name") else F.col(c) for c in df.columns])
    back = decode_nested(text, "users")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_rating_text_numbers(spark):
    rows = [("{'rate': '4.5', 'count': 1}",), ("{'rate': 3, 'count': None}",), (None,)]
    df = spark.createDataFrame(rows, "rating string").withColumn("id", F.lit(1)).withColumn("src_pos", F.lit(1))
    from shopflow.operators.decode import decode_rating_text

    out = [(r.rating_rate, r.rating_count) for r in decode_rating_text(df).collect()]
    assert out == [(4.5, 1), (3.0, None), (None, None)]


def test_load_time_is_fixed_for_the_run(spark):
    import time

    df = P.clean_products(_products(spark, [(1, "t", 1.0, "d", "c", "i", None, 1)]))
    first = df.first().loaded_at
    time.sleep(0.01)
    assert df.first().loaded_at == first


def test_each_product_rule_is_reported(spark):
    from shopflow.operators.quality import validate_products

    rows = [
        (1, "ok", 10.0, "d", "c", "i", (4.0, 1), 1),
        (1, "ok", 10.0, "d", "c", "i", (4.0, 1), 2),
        (2, " \t", 10.0, "d", None, "i", (4.0, 1), 3),
        (3, "t", math.nan, "d", "c", "i", None, 4),
        (4, "t", 999.004, "d", "c", "i", (5.5, 1), 5),
        (5, "t", 1000.0, "d", "c", "i", (math.nan, 1), 6),
        (6, "t", 0.004, "d", "c", "i", (-1.0, 1), 7),
        (6, "t", 0.004, "d", "c", "i", (-1.0, 1), 7),
    ]
    found = {(r.src_pos, r.rule) for r in validate_products(_products(spark, rows)).collect()}
    assert found == {
        (2, "duplicate_id"),
        (3, "missing_title"),
        (3, "missing_category"),
        (4, "missing_price"),
        (4, "missing_rating"),
        (5, "rating_out_of_range"),
        (6, "price_out_of_range"),
        (6, "missing_rating"),
        (7, "price_out_of_range"),
        (7, "rating_out_of_range"),
    }


def test_each_user_rule_is_reported(spark):
    from shopflow.operators.quality import validate_users

    schema = _with_position(S.RAW_USERS)
    good = ((None, None), "city", "st", 1, "12345")
    rows = [
        (good, 1, "a@b.c", "u", "p", ("a", "b"), "1", 0, 1),
        (good, 1, "a@b.c", "u", "p", ("a", "b"), "1", 1, 2),
        (((None, None), None, "st", 1, "1234"), 2, " ", "u", "p", ("a", None), "1", 0, 3),
        (None, 3, "a@@b", "u", "p", None, "1", 0, 4),
        (((None, None), "c", "st", 1, "12345-678"), 4, " x@y \\n", "u", "p", (None, "b"), "1", 0, 5),
        (((None, None), "c", "st", 1, "12345-6789"), 5, "@y", "u", "p", ("a", "b"), "1", 0, 6),
    ]
    found = {(r.src_pos, r.rule) for r in validate_users(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        (2, "duplicate_id"),
        (3, "missing_email"),
        (3, "missing_name"),
        (3, "missing_city"),
        (3, "bad_zipcode"),
        (4, "bad_email"),
        (4, "missing_name"),
        (4, "missing_city"),
        (4, "bad_zipcode"),
        (5, "missing_name"),
        (5, "bad_zipcode"),
        (6, "bad_email"),
    }


def test_each_cart_rule_is_reported(spark):
    from shopflow.operators.quality import validate_carts

    schema = T.StructType(
        list(S.RAW_CARTS.fields)
        + [T.StructField("fetched_at", T.TimestampType()), T.StructField("src_pos", T.LongType())]
    )
    fetched = dt.datetime(2024, 1, 5)
    rows = [
        (1, 10, "2024-01-01T00:00:00Z", [(5, 1.0)], 0, fetched, 1),
        (2, 10, "2024-01-01T00:00:00Z", [], 0, fetched, 2),
        (3, 10, "2024-01-01T00:00:00Z", None, 0, fetched, 3),
        (4, 99, "2024-01-01T00:00:00Z", [(-1, 1.0)], 0, fetched, 4),
        (5, 10, "2024-01-01T00:00:00Z", [(5, 2.5), (6, 0.0)], 0, fetched, 5),
        (6, 10, "2024-01-06T00:00:00Z", [(5, 1.0), (5, 1.0)], 0, fetched, 6),
        (6, 10, "2024-01-06T00:00:00Z", [(5, 1.0), (5, 1.0)], 0, fetched, 6),
    ]
    carts = spark.createDataFrame(rows, schema)
    products = _products(spark, [(5, "t", 1.0, "d", "c", "i", None, 1), (6, "t", 1.0, "d", "c", "i", None, 2)])
    users = spark.createDataFrame([(10,)], "id long")
    found = {(r.src_pos, r.rule) for r in validate_carts(carts, products, users).collect()}
    assert found == {
        (2, "no_items"),
        (3, "no_items"),
        (4, "unknown_product"),
        (4, "unknown_user"),
        (5, "bad_quantity"),
        (6, "duplicate_item"),
        (6, "date_after_fetch"),
    }


def test_fetch_delay_band_edges(spark):
    from shopflow.operators.sales import fetch_delay_bands

    schema = T.StructType(
        list(S.RAW_CARTS.fields)
        + [T.StructField("fetched_at", T.TimestampType()), T.StructField("src_pos", T.LongType())]
    )
    day = dt.datetime(2024, 6, 1)
    dates = {
        1: "2024-06-01T00:00:01Z",  # a second after the fetch
        2: "2024-06-01T00:00:00Z",  # same instant: 0 days
        3: "2024-05-28T00:00:00Z",  # 4 days
        4: "2024-05-29T00:00:01Z",  # just under 3 days
        5: "2024-04-02T00:00:00Z",  # 60 days
        6: "2024-04-02T00:00:01Z",  # just under 60 days
    }
    rows = [(i, 1, d, [], 0, day, i) for i, d in dates.items()]
    got = {r.band: r.carts for r in fetch_delay_bands(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"before_cart_time": 1, "0-3 days": 2, "4-59 days": 2, "60+ days": 1}


def test_top_products_ties_and_small_categories(spark):
    from shopflow.operators.sales import top_products_per_category

    prods = P.clean_products(
        _products(
            spark,
            [(i, "t", 1.0, "d", "big" if i <= 5 else "small", "i", None, i) for i in range(1, 7)],
        ),
        L,
    )
    items = C.cart_line_items(
        _carts(
            spark,
            [(1, 1, "2024-01-01T00:00:00Z", [(5, 3.0), (4, 3.0), (3, 3.0), (2, 1.0), (6, 1.0), (1, 9.0)], 0)],
        ),
        L,
    )
    out = [(r.category, r.rank, r.product_id, r.units) for r in top_products_per_category(items, prods).collect()]
    assert out == [("big", 1, 1, 9), ("big", 2, 3, 3), ("big", 3, 4, 3), ("small", 1, 6, 1)]


def test_units_by_city_uses_the_latest_city(spark):
    from shopflow.operators.sales import units_by_city

    schema = _with_position(S.RAW_USERS)

    def addr(city):
        return ((None, None), city, "st", 1, "12345")

    users = spark.createDataFrame(
        [
            (addr("Oldtown"), 1, "e", "u", "p", None, "1", 0, 1),
            (addr("Newtown"), 1, "e", "u", "p", None, "1", 1, 9),
            (addr("NEWTOWN"), 2, "e", "u", "p", None, "1", 0, 2),
            (addr(None), 3, "e", "u", "p", None, "1", 0, 3),
        ],
        schema,
    )
    items = C.cart_line_items(
        _carts(
            spark,
            [
                (1, 1, "2024-01-01T00:00:00Z", [(5, 2.0), (6, 1.0)], 0),
                (2, 2, "2024-01-01T00:00:00Z", [(5, 4.0)], 0),
                (3, 3, "2024-01-01T00:00:00Z", [(5, 1.0)], 0),
                (4, 7, "2024-01-01T00:00:00Z", [(5, 1.0)], 0),
            ],
        ),
        L,
    )
    out = [(r.city, r.buyers, r.units) for r in units_by_city(items, users).collect()]
    assert out == [("NEWTOWN", 1, 4), ("Newtown", 1, 3)]


def test_product_changes_classification(spark):
    from shopflow.operators.changes import product_changes

    earlier = P.clean_products(
        _products(
            spark,
            [
                (1, "a", 1.0, "d", None, "i", None, 1),
                (2, "b", 2.0, "d", "c", "i", None, 2),
                (3, "c", None, "d", "c", "i", None, 3),
            ],
        ),
        L,
    )
    current = P.clean_products(
        _products(
            spark,
            [
                (1, " a ", 1.0, "other", None, "i2", None, 1),
                (2, "b", 2.5, "d", "c", "i", None, 2),
                (4, "d", 4.0, "d", "c", "i", None, 3),
            ],
        ),
        L,
    )
    out = [(r.id, r.change, r.old_price, r.new_price) for r in product_changes(earlier, current).collect()]
    assert out == [(1, "same", 1.0, 1.0), (2, "changed", 2.0, 2.5), (3, "removed", None, None), (4, "added", None, 4.0)]


def test_cart_sizes_and_repeats_count_copies_once(spark):
    from shopflow.operators.sales import cart_size_distribution, repeated_products_in_cart

    schema = T.StructType(list(S.RAW_CARTS.fields) + [T.StructField("src_pos", T.LongType())])
    rows = [
        (1, 1, "2024-01-01T00:00:00Z", [(5, 1.0), (5, 2.5), (6, 1.0)], 0, 1),
        (1, 1, "2024-01-01T00:00:00Z", [(5, 1.0), (5, 2.5), (6, 1.0)], 0, 1),
        (2, 1, "2024-01-01T00:00:00Z", None, 0, 2),
        (3, 1, "2024-01-01T00:00:00Z", [], 0, 3),
        (4, 1, "2024-01-01T00:00:00Z", [(7, 1.0)], 0, 4),
    ]
    carts = spark.createDataFrame(rows, schema)
    sizes = [(r.items, r.carts) for r in cart_size_distribution(carts).collect()]
    assert sizes == [(0, 2), (1, 1), (3, 1)]
    repeats = [tuple(r) for r in repeated_products_in_cart(carts).collect()]
    assert repeats == [(1, 1, 5, 2, 3.5)]


def test_high_rated_share_counts_missing_ratings_as_not_high(spark):
    rows = [
        (1, "t", 1.0, "d", "a", "i", (4.0, 1), 1),
        (2, "t", 1.0, "d", "a", "i", None, 2),
        (3, "t", 1.0, "d", "a", "i", (math.nan, 1), 3),
        (4, "t", 1.0, "d", "b", "i", (4.5, 1), 4),
        (5, "t", 1.0, "d", None, "i", (5.0, 1), 5),
    ]
    out = [tuple(r) for r in R.high_rated_share_by_category(P.clean_products(_products(spark, rows), L)).collect()]
    assert out == [("a", 3, 1, 1 / 3), ("b", 1, 1, 1.0)]

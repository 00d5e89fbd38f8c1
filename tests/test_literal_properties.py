"""Any Python-literal dict that repr() writes decodes back to the same values."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from shopflow.functions.literals import decode_literal, encode_literal

SCHEMA = T.StructType(
    [
        T.StructField("a", T.StringType()),
        T.StructField("b", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("x", T.DoubleType()),
    ]
)

# Any text without lone surrogates (which UTF-8 cannot hold).
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)

RECORD = st.fixed_dictionaries(
    {
        "a": st.one_of(st.none(), TEXT),
        "b": st.one_of(st.none(), TEXT),
        "n": st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
        "x": st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
    }
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RECORD, min_size=1, max_size=60))
def test_repr_text_decodes_to_the_same_values(spark, records):
    df = spark.createDataFrame([(repr(r),) for r in records], "t string")
    got = [row.d for row in df.select(decode_literal("t", SCHEMA).alias("d")).collect()]
    for want, row in zip(records, got):
        assert row.asDict() == want


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RECORD, min_size=1, max_size=60))
def test_encoded_text_decodes_to_the_same_values(spark, records):
    df = spark.createDataFrame([(r,) for r in records], T.StructType([T.StructField("r", SCHEMA)]))
    text = df.select(encode_literal("r").alias("t"))
    got = [row.d for row in text.select(decode_literal("t", SCHEMA).alias("d")).collect()]
    for want, row in zip(records, got):
        assert row.asDict() == want


PRICES = st.one_of(
    st.floats(min_value=-1e7, max_value=1e7, allow_nan=False),
    st.integers(min_value=-10**9, max_value=10**9).map(lambda c: c / 1000),
    st.integers(min_value=-10**7, max_value=10**7).map(lambda c: c / 200),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(PRICES, min_size=1, max_size=300))
def test_cents_and_labels_match_python(spark, prices):
    from pyspark.sql import functions as F

    from shopflow.functions.numbers import currency_label, round_cents

    df = spark.createDataFrame([(p,) for p in prices], "p double")
    rows = df.select(round_cents("p").alias("c"), currency_label(F.col("p")).alias("l")).collect()
    for p, row in zip(prices, rows):
        assert row.c == round(p * 100) / 100
        assert row.l == "$" + f"{p:.2f}"

"""Malformed responses and literal texts fail the job instead of losing or changing values."""

from __future__ import annotations

import pytest

from shopflow.functions.literals import decode_literal
from shopflow.sources.json_arrays import read_json_arrays

RATING = "struct<rate:double,count:bigint>"


@pytest.mark.parametrize(
    "body",
    ['[{"id":1}] junk', '[{"id":1}][{"id":2}]', '[{"id":1}],[{"id":2}]', '[null,{"id":1}]', '{"id":1}', "[1]"],
)
def test_responses_that_are_not_one_array_of_objects_fail(spark, tmp_path, body):
    # Each body is deliberately malformed.
    from pyspark.sql.types import LongType, StructField, StructType

    schema = StructType([StructField("id", LongType())])
    path = tmp_path / "body.json"
    path.write_text(body)
    with pytest.raises(Exception):
        read_json_arrays(spark, str(path), schema).collect()
    path.write_text(' [{"id":1}, {"id":2}]\n')
    assert [r.id for r in read_json_arrays(spark, str(path), schema).collect()] == [1, 2]


@pytest.mark.parametrize(
    "body",
    [
        '[{"title":5}]',
        '[{"title":{"a":1}}]',
        '[{"title":true}]',
        '[{"price":"NaN"}]',
        '[{"price":NaN}]',
        '[{"place":{"city":7}}]',
    ],
)
def test_values_of_the_wrong_type_fail(spark, tmp_path, body):
    # Each body deliberately holds one value of a wrong type.
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string("title string, price double, place struct<city:string>")
    path = tmp_path / "body.json"
    path.write_text(body)
    with pytest.raises(Exception):
        read_json_arrays(spark, str(path), schema).collect()
    path.write_text('[{"title":"5","price":1,"place":{"city":"7"}},{"title":null,"place":{"city":null}},{"place":null}]')
    rows = read_json_arrays(spark, str(path), schema).orderBy("src_index").collect()
    assert [(r.title, r.price, r.place and r.place.city) for r in rows] == [("5", 1.0, "7"), (None, None, None), (None, None, None)]
    assert rows[1].place is not None and rows[2].place is None


@pytest.mark.parametrize(
    "text",
    ["{'rate': 1 7}", "{'rate': 4 .2}", "{'rate': 1}}", "{'rate': 1} more", "", "  ", "null", "{'rate': null}", "{'rate': 1}, {}"],
)
def test_text_that_is_no_literal_fails(spark, text):
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(RATING)
    cells = spark.createDataFrame([(text,)], "cell string")
    with pytest.raises(Exception):
        cells.select(decode_literal("cell", schema)).collect()
    good = spark.createDataFrame([("{'rate': -4.2, 'count': None}",), (None,), ("None",)], "cell string")
    assert [r[0] and r[0].rate for r in good.select(decode_literal("cell", schema)).collect()] == [-4.2, None, None]

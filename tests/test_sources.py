"""JSON array source on made-up response files."""

from __future__ import annotations

import json

import pytest

from shopflow import schemas as S
from shopflow.sources.json_arrays import read_json_arrays


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_records_keep_file_and_index(spark, tmp_path):
    # Made-up product records, as an API page would hold them.
    page1 = [{"id": 1, "title": " a ", "price": 5, "rating": {"rate": 4.5, "count": 2}}, {"id": 2}]
    page2 = [{"id": 3, "title": "ü😀", "price": 1.015, "category": None, "image": "x", "rating": None}]
    f1 = _write(tmp_path, "p1.json", json.dumps(page1))
    f2 = _write(tmp_path, "p2.json", json.dumps(page2, ensure_ascii=False))
    rows = read_json_arrays(spark, [f1, f2], S.RAW_PRODUCTS).orderBy("src_file", "src_index").collect()
    assert [(r.id, r.src_index) for r in rows] == [(1, 0), (2, 1), (3, 0)]
    assert rows[0].price == 5.0 and rows[0].title == " a " and rows[0].rating["count"] == 2
    assert rows[1].title is None and rows[1].rating is None
    assert rows[2].title == "ü😀" and rows[2].src_file.endswith("p2.json")


def test_empty_array_gives_no_rows(spark, tmp_path):
    f = _write(tmp_path, "empty.json", "[]")
    assert read_json_arrays(spark, [f], S.RAW_CARTS).count() == 0


@pytest.mark.parametrize(
    "text",
    [
        '{"id": 1}',
        "[1, 2]",
        '[{"id": "one"}]',
        '[{"id": 1, "price": "cheap"}]',
        '[{"id": 1, "rating": {"rate": 4.0, "count": 2.5}}]',
        "[{",
    ],
)
def test_malformed_responses_fail(spark, tmp_path, text):
    f = _write(tmp_path, "bad.json", text)
    with pytest.raises(Exception):
        read_json_arrays(spark, [f], S.RAW_PRODUCTS).collect()


def test_carts_keep_nested_lists(spark, tmp_path):
    carts = [
        {"id": 1, "userId": 9, "date": "2024-01-01T00:00:00Z", "products": [], "__v": 0},
        {"id": 2, "userId": 9, "date": "2024-01-01T00:00:00Z", "products": None, "__v": 0},
        {"id": 3, "userId": 9, "date": "2024-01-01T00:00:00Z",
         "products": [{"productId": 5, "quantity": 1}, {"productId": 5, "quantity": 2.5}], "__v": 1},
    ]
    f = _write(tmp_path, "carts.json", json.dumps(carts))
    rows = {r.id: r for r in read_json_arrays(spark, [f], S.RAW_CARTS).collect()}
    assert rows[1].products == [] and rows[2].products is None
    assert [(p.productId, p.quantity) for p in rows[3].products] == [(5, 1.0), (5, 2.5)]


def test_responses_from_files_and_urls_together(spark, tmp_path):
    from shopflow.plans.etl import read_responses

    # Made-up user records split over a file path and a file URL.
    a = _write(tmp_path, "u1.json", json.dumps([{"id": 1, "email": "A@x"}, {"id": 2}]))
    b = _write(tmp_path, "u2.json", json.dumps([{"id": 3, "name": {"firstname": "z", "lastname": None}}]))
    df = read_responses(spark, [a, "file://" + b], "users")
    rows = sorted((r.id, r.src_index, r.src_file.endswith(".json")) for r in df.collect())
    assert rows == [(1, 0, True), (2, 1, True), (3, 0, True)]
    assert df.columns[-2:] == ["src_file", "src_index"]

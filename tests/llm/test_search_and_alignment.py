"""Lexical search, URL filter and tokenizer alignment against plain versions on small made-up tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import alignment, lexical_search, url_filter
from shopflow.llm.url_filter import Rule

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(docs, items, k):
    """All scores of all documents, computed one by one."""
    counts = [(id, Counter(_terms(text))) for id, text in docs]
    n_docs, n_all = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    found = []
    for item, text in items:
        scores = []
        for id, held in counts:
            size = 50 + 50 * sum(held.values()) * n_docs // n_all
            score = 0
            for term in set(_terms(text)) & set(held):
                df = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * held[term] // (1_000 * held[term] + 20 * size))
            if score and id is not None:
                scores.append((-score, id))
        found += [(item, rank, id, -score) for rank, (score, id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "POSTINGS", 2_000)  # several indexes per task
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in range(300)] + ["Été", "漢字", "A1b"]
    share = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(1, 60), p=share / share.sum())) for _ in range(700)]
    texts[100:300] = [texts[0]] * 200  # more equal scores than places
    docs = [*enumerate(texts), (900, None), (901, ""), (902, "... --"), (None, "w1 w2"), (5, "w1 w1 w1"), (903, "w7 " * 20_000)]
    items = [(k, " ".join(rng.choice(words, 12))) for k in range(20)] + [(50, texts[0]), (51, None), (52, "zzz"), (53, "")]
    frames = [spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")]
    found = lexical_search.search(frames[0].withColumn("score", F.lit("x")), frames[1], k=20)
    assert sorted(map(tuple, found.collect())) == _ranked(docs, items, 20)
    assert lexical_search.search(frames[0], frames[1].limit(0)).count() == 0
    assert lexical_search.search(frames[0].limit(0), frames[1]).count() == 0


def test_queries_in_several_passes_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"a{k % 7} b{k % 5} c") for k in range(60)], "doc_id long, text string")
    items = spark.createDataFrame([(k, f"a{k} b{k}") for k in range(5)], "item_id long, text string")
    whole = sorted(map(tuple, lexical_search.search(docs, items, k=9).collect()))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 8)
    assert sorted(map(tuple, lexical_search.search(docs, items, k=9).collect())) == whole


RULES = [Rule("org/", "allow"), Rule("shop.org/a/", "block"), Rule("shop.org/a/b1", "allow"), *url_filter.GENERAL_RULES]


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [  # Invented addresses.
        ("https://WWW.Shop.ORG/a/x?q#f", "www.shop.org", "/a/x", "shop.org/a/", "block"),
        ("https://shop.org/a/b17", "shop.org", "/a/b17", "shop.org/a/b1", "allow"),
        ("https://myshop.org/a/x", "myshop.org", "/a/x", "org/", "allow"),
        ("https://shop.org?a/", "shop.org", "", None, "allow"),
        ("x://y://org/", "y:", "//org/", None, "allow"),
        ("http://big-casino.net/", "big-casino.net", "/", "*^casino^*", "block"),
        ("http://casinos.net/", "casinos.net", "/", None, "allow"),
        ("http://casino.org/", "casino.org", "/", "org/", "allow"),
        ("http://a.net/pic.jpg", "a.net", "/pic.jpg", "*/*.jpg", "block"),
        ("no address", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_verdicts(spark, monkeypatch, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(url, "x"), (url, "x")], "url string, rule string")
    found = url_filter.judge(pages, RULES).select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in found] == [(host, path, rule, verdict)] * 2
    monkeypatch.setattr(url_filter, "RULES_AT_ONCE", 7)
    assert url_filter.judge(pages, RULES).select("host", "path", "rule", "verdict").collect() == found


def test_url_filter_on_an_empty_table(spark):
    assert url_filter.judge(spark.createDataFrame([], "url string"), RULES).count() == 0


def _aligned(aligner, text):
    """Groups and links of a text, by comparing all token spans."""
    encoded = aligner._encode_first(" " + (text or "")), aligner.second.encode(text or "")
    spans = []
    for ids, entries in zip(encoded, (aligner.a.entries, aligner.b.entries), strict=True):
        ends = np.cumsum([len(entries[k].as_py()) for k in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
        if b"".join(entries[k].as_py() for k in ids) != (" " + (text or "")).encode():
            return 0, 0, 0, "", Counter()
    a, b = spans
    links = Counter((x, y) for s, e, x in a for t, f, y in b if max(s, t) < min(e, f))
    shared = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
    groups = ["|".join(",".join(str(x) for _, e, x in side if low < e <= high) for side in spans) for low, high in zip([0, *shared], shared)]
    return len(a), len(b), len(shared), ";".join(groups), links


def test_alignment_equals_comparing_spans(spark, monkeypatch):
    texts = [None, "", " ", "one two", "one two", "naïve 漢字 🙂  <s> <|endoftext|>\n", "▁", "tokenization's " * 30, "a\0b", "x" * 500]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "one", "x")], "doc_id long, text string, pairs string")
    vocabularies = alignment.read_vocabularies()
    aligner = alignment.Aligner(*vocabularies)
    wanted = {k: _aligned(aligner, t) for k, t in [*enumerate(texts), (None, "one")]}
    counts = Counter(pair for *_, links in wanted.values() for pair in links)
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", 20)  # several parts of the counts
    aligned = alignment.align(docs, vocabularies).checkpoint()
    rated = {r.doc_id: r for r in alignment.rate_links(aligned).collect()}
    assert len(rated) == len(wanted)
    for id, (n_a, n_b, n_groups, groups, links) in wanted.items():
        row = rated[id]
        assert (row.n_a, row.n_b, row.n_groups, row.groups, row.n_links) == (n_a, n_b, n_groups, groups, links.total())
        assert row.count_sum == sum(n * counts[pair] for pair, n in links.items())
        assert row.n_best == sum(n for (a, b), n in links.items() if counts[a, b] == most[a])
    none = alignment.align(docs.limit(0), vocabularies)
    assert alignment.rate_links(none.checkpoint()).count() == 0


def test_long_white_space_takes_the_patient_encoder():
    aligner = alignment.Aligner(*alignment.read_vocabularies())
    text = "a" + " " * (alignment.LONG_BLANK + 5) + "b"
    assert aligner._encode_first(text) == aligner.first.encode_ordinary(text)


def test_registered_columns_have_their_types(spark, odd_dir):
    from shopflow.llm import jobs

    shards = dict(jobs.document_shards(spark, odd_dir).dtypes)
    assert shards == {
        "doc_id": "bigint", "size": "bigint", "text_crc32": "bigint", "law": "string", "shard": "int", "slot": "bigint", "grown_shard": "int",
    }
    assert dict(jobs.page_verdicts(spark, odd_dir).dtypes) == {
        c: "bigint" if c == "page_id" else "string" for c in ("page_id", "host", "path", "rule", "verdict", "pattern")
    }
    found = dict(jobs.tokenizer_alignment(spark, odd_dir).dtypes)
    assert found.pop("groups_sha256") == "string" and set(found.values()) == {"bigint"}

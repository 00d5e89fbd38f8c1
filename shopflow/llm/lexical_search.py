"""Exact ranked search by words, with posting lists in blocks of similar documents.

One pass over the texts keeps, per document, its length and the counts of the terms that
some query uses. From these a task builds an index of its documents: the posting list of
a term is clustered by document similarity, and each cluster stores the largest impact of
every term among its documents. The sum of these maxima over a query's terms is the most
that any document of the cluster can score; a cluster is passed over only if that is less
than the k-th best score so far. A task returns its best documents per query, and Spark
merges them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.components import saved

#: Bytes of query text searched for at a time; more queries take more passes.
QUERY_BYTES = 250_000
#: Postings of a task's documents that are indexed at a time.
POSTINGS = 1_000_000
#: Documents per block of a posting list, on average.
BLOCK = 32
#: Dimensions of the sketches by which documents are compared.
SKETCH = 16
#: Parts in which the best documents of all tasks are merged first.
MERGE_PARTS = 64

#: Bytes of terms, with A to Z made lower case; all others separate terms.
_TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order: runs of ASCII letters and digits and of all non-ASCII characters."""
    return (text or b"").translate(_TERM_BYTES).split()


class Index:
    """Posting lists over some documents, each cut into blocks of similar documents.

    ``sizes`` tells how many terms each document has; ``terms`` and ``impacts`` hold them
    document by document.
    """

    def __init__(self, n_terms: int, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids, self.sizes, self.terms, self.impacts = ids, sizes, terms, impacts
        self.starts, self.n_terms = np.cumsum(sizes) - sizes, n_terms
        order = np.argsort(terms, kind="stable")
        self.by_term = np.repeat(np.arange(len(ids)), sizes)[order]
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, impacts)
        directions = np.random.default_rng(0).standard_normal((n_terms, SKETCH)).astype(np.float32)
        sketches = np.add.reduceat(directions[terms] * impacts[:, None].astype(np.float32), self.starts, axis=0)
        self.sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)

    def places(self, docs: np.ndarray) -> np.ndarray:
        """Where the postings of documents lie, document by document."""
        sizes = self.sizes[docs]
        return np.arange(sizes.sum()) + np.repeat(self.starts[docs] - np.cumsum(sizes) + sizes, sizes)

    def blocks(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each document of a posting list, and the blocks' highest impact of every term.

        Documents join the most similar of some evenly spaced documents of the list.
        """
        pivots = docs[:: min(BLOCK, len(docs))]
        block = np.argmax(np.einsum("ik,jk->ij", self.sketches[docs], self.sketches[pivots]), axis=1)
        places = self.places(docs)
        highest = np.zeros(len(pivots) * self.n_terms, np.int64)
        np.maximum.at(highest, np.repeat(block * self.n_terms, self.sizes[docs]) + self.terms[places], self.impacts[places])
        return block, highest.reshape(len(pivots), self.n_terms)

    def scores(self, docs: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact scores of documents."""
        asked = np.zeros(self.n_terms, bool)
        asked[query] = True
        places = self.places(docs)
        sizes = self.sizes[docs]
        return np.add.reduceat(self.impacts[places] * asked[self.terms[places]], np.cumsum(sizes) - sizes)

    def search(self, queries: list[np.ndarray], best: list[Best]) -> None:
        """Offer each query's ``best`` every document that can be among them.

        Posting lists are read by falling impact. A query needs no more of them when its
        terms left over can't reach its k-th best score together.
        """
        asking: dict[int, list[int]] = {}
        for k, query in enumerate(queries):
            for term in query.tolist():
                asking.setdefault(term, []).append(k)
        left = [int(self.highest[query].sum()) for query in queries]
        seen = np.zeros((len(queries), len(self.ids)), bool)
        for term in sorted(asking, key=lambda t: (-self.highest[t], t)):
            open_for = [k for k in asking[term] if left[k] >= best[k].least]
            for k in asking[term]:
                left[k] -= int(self.highest[term])
            docs = self.by_term[self.bounds[term] : self.bounds[term + 1]]
            if not open_for or not len(docs):
                continue
            block, highest = self.blocks(docs)
            for k in open_for:
                most = highest[:, queries[k]].sum(axis=1)
                # The most promising blocks first: their scores may rule out the others.
                leading = most >= np.sort(most)[-len(most) // 8]
                for part in (leading, ~leading):
                    rows = docs[(part & (most >= best[k].least))[block]]
                    rows = rows[~seen[k, rows]]
                    if len(rows):
                        seen[k, rows] = True
                        best[k].offer(self.scores(rows, queries[k]), self.ids[rows])


class Best:
    """The k best documents of a query so far; equal scores go by ascending id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        self.scores, self.ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        if len(self.scores) >= self.k:
            order = np.lexsort((self.ids, -self.scores))[: self.k]
            self.scores, self.ids = self.scores[order], self.ids[order]
            self.least = int(self.scores[-1])


def _term_counts(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and the queries' terms in it with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = Counter(map(places.get, words))
                found.pop(None, None)
                totals.append(len(words))
                terms.append(sorted(found))
                counts.append([found[t] for t in terms[-1]])
            lists = pa.list_(pa.int32())
            columns = [batch.column("id"), pa.array(totals, pa.int64()), pa.array(terms, lists), pa.array(counts, lists)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>")


def _search(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_all: int, k: int):
    """The best documents of a partition for each query, by the query's place."""

    def index(parts: list[pa.RecordBatch]) -> Index:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, n = table["id"].to_numpy(), table["n"].to_numpy()
        flat = table.select(["terms", "counts"]).flatten()
        sizes = np.asarray(pc.list_value_length(flat["terms"])).astype(np.int64)
        terms, counts = (np.asarray(pc.list_flatten(flat[c])).astype(np.int64) for c in ("terms", "counts"))
        length = np.repeat(50 + 50 * n * n_docs // n_all, sizes)
        impacts = weights[terms] * (1_000_000_000 * counts // (1_000 * counts + 20 * length))
        return Index(len(weights), ids, sizes, terms, impacts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]

        def search(parts: list[pa.RecordBatch]) -> None:
            if parts:
                index(parts).search(queries, best)

        waiting, postings = [], 0
        for batch in batches:
            held = pc.list_value_length(batch.column("terms")).to_numpy()
            ends, at = np.cumsum(held), 0
            while at < batch.num_rows:
                # As many documents as still fit, and at least one.
                before = ends[at - 1] if at else 0
                end = max(int(np.searchsorted(ends, before + POSTINGS - postings, "right")), at + (not waiting))
                waiting.append(batch.slice(at, end - at))
                postings += int(ends[end - 1] - before) if end > at else 0
                if end < batch.num_rows:
                    search(waiting)
                    waiting, postings = [], 0
                at = end
        search(waiting)
        place = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        found = [place, np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["place", "doc", "score"])

    return run


def _search_batch(docs: DataFrame, items: list, k: int) -> DataFrame | None:
    """The k best documents of a bounded number of queries."""
    words: dict = {}
    for item, text in items:
        words.setdefault(item, set()).update(terms_of(bytes(text or b"")))
    places = {term: k for k, term in enumerate(sorted(set().union(*words.values())))}
    if not places:
        return None
    counted = saved(_term_counts(docs, places), "terms")
    n_docs, n_all = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(places))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n  # one row per term of the queries
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding], np.int64)
    queries = [np.array(sorted(places[t] for t in terms), np.int64) for terms in words.values()]
    usable = counted.filter("id is not null and size(terms) > 0")
    found = usable.mapInArrow(_search(queries, weights, n_docs, n_all, k), "place long, doc long, score long")
    part = F.pmod(F.xxhash64("doc"), F.lit(MERGE_PARTS))
    for keys in (["place", part], ["place"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc")
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(words)), "place long, item long")
    return found.join(F.broadcast(names), "place").select("item", "rank", "doc", "score")  # one row per query


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, id: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """For each item, the k documents that match the words of its text best.

    Returns ``item``, ``rank`` (from 1), ``id`` and ``score``; equal scores go by ascending
    id, and documents scoring 0 are left out. A document's score adds up, over the item's
    distinct terms, the term's rarity times a share that grows with its count and falls
    with the document's length, in whole numbers. Null and empty texts match nothing. Rows
    that repeat an item's id form one item; a document row without an id counts in the
    statistics only, and repeated documents are ranked one by one. Both ids are whole numbers.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    asked = items.select(F.col(item).cast("long").alias("item"), F.col(text).cast("string").cast("binary").alias("text"))
    asked = asked.filter("length(text) > 0").distinct()
    passes = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BYTES)
    found = None
    for at in range(passes):
        some = asked.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == at).collect()
        result = _search_batch(texts, some, k)
        if result is not None:
            found = result if found is None else found.unionByName(result)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, rank int, doc long, score long")
    return found.select(F.col("item").alias(item), "rank", F.col("doc").alias(id), "score")

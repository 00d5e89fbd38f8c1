"""Toxicity by the nearest labelled examples.

A text is the TF-IDF vector of its words. Words and word beginnings that are strongly
associated with either label in the examples count in full, all others little: they
decide between texts that are equal in the telling ones, and give every text that shares
a word with an example its neighbours. Examples lie in an inverted index in blocks, with
the largest weight of each term per block. A search visits blocks by their highest
possible cosine and stops when no block left can reach the k-th best: the neighbours
are exact. Votes weighted by similarity give a score, calibrated on the examples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.boosting import _sigmoid, calibrate

#: Labelled texts used as examples.
EXAMPLES = 6_000
#: The fewest examples that hold a telling term, and its likelihood ratio.
LEAST_EXAMPLES = 4
LEAST_RATIO = 15.0
#: How much any other word weighs beside a telling term.
ORDINARY = 0.05
#: Share of the examples from which other words are common: a text is compared by them only if it has no rarer ones.
COMMON = 0.05
#: Lengths of the word beginnings that can be telling terms.
PREFIXES = (4, 5)
NEIGHBOURS = 15
BLOCK = 256
_MARKS = ".,;:!?\"'()[]{}<>|*#$%&-_/\\"


def word_terms(word: str) -> set[str]:
    """The word without punctuation around it, and its beginnings marked with a star."""
    word = word.strip(_MARKS)
    return {word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)} if word else set()


class TermIds(dict):
    """Ids of the vocabulary's terms in each word, packed; remembered up to a limit."""

    LIMIT = 300_000

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        ids = sorted(self.vocabulary[t] for t in word_terms(word) if t in self.vocabulary)
        packed = self[word] = np.array(ids, np.uint32).tobytes()
        return packed

    def counts(self, text: str | None) -> np.ndarray:
        """Rows of ``term, count`` for the vocabulary's terms in a text, by term."""
        found = np.frombuffer(b"".join(map(self.__getitem__, (text or "").lower().split())), np.uint32)
        return np.stack(np.unique(found, return_counts=True), axis=1).astype(np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    ends = np.cumsum(sizes, dtype=np.int32)
    numbers = np.repeat(starts - ends + sizes, sizes)
    numbers += np.arange(len(numbers), dtype=np.int32)
    return numbers


class ExampleIndex:
    """Examples as unit TF-IDF vectors in a block-max inverted index.

    ``idf`` holds the weight of each term; an example is its id, whether it is toxic, and
    its ``(term, count)`` pairs. The postings of a term are ordered by example, so each
    block of examples has one run of them, kept with its largest weight. The first
    ``telling`` terms (default: all) are never left out as common.
    """

    def __init__(
        self, vocabulary: dict[str, int], idf: np.ndarray, examples: list[tuple[int, int, tuple]], telling: int | None = None
    ):
        self.vocabulary, self.idf = vocabulary, idf
        examples = [(i, toxic, np.asarray(counts, np.int64).reshape(-1, 2)) for i, toxic, counts in examples]
        blank = [toxic for _, toxic, counts in examples if not len(counts)]
        share = sum(toxic for _, toxic, _ in examples) / max(len(examples), 1)
        # The examples without terms speak for the texts without terms.
        self.blank_score = (sum(blank) + share) / (len(blank) + 1)
        # Examples with the same first terms, the most telling ones, share blocks.
        kept = sorted((e for e in examples if len(e[2])), key=lambda e: (e[2][:8, 0].tolist(), e[0]))
        self.ids = np.array([i for i, _, _ in kept], np.int64)
        self.toxic = np.array([t for _, t, _ in kept], float)
        self.blocks = -(-len(kept) // BLOCK)
        self.scale = (1.0, 0.0)
        if kept:
            held = np.bincount(np.concatenate([c[:, 0] for _, _, c in kept]), minlength=len(idf))
            self.common = held > COMMON * len(examples)
            self.common[:telling] = False
            self._fill([self.vector(counts) for _, _, counts in kept])
            votes = np.array([self.vote(*self.nearest(c, skip=k)) for k, (_, _, c) in enumerate(kept)])
            self.scale = calibrate(self._margin(votes), self.toxic)

    def _fill(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        terms = np.concatenate([t for t, _ in vectors])
        places = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        order = np.lexsort((places, terms))
        terms, self.places = terms[order], places[order].astype(np.int32)
        self.weights = np.concatenate([w for _, w in vectors])[order].astype(np.float32)
        run = terms * self.blocks + self.places // BLOCK
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        #: Where each run of postings starts, its block and its largest weight; where each term's runs start.
        self.run_starts = np.append(starts, len(run)).astype(np.int32)
        self.run_blocks = (run[starts] % self.blocks).astype(np.int32)
        self.highest = np.maximum.reduceat(self.weights, starts)
        self.term_starts = np.searchsorted(terms[starts], np.arange(len(self.idf) + 1)).astype(np.int32)

    def vector(self, counts: np.ndarray | tuple) -> tuple[np.ndarray, np.ndarray]:
        terms, times = np.asarray(counts, np.int64).T
        weights = (1 + np.log(times)) * self.idf[terms]
        return terms, weights / np.sqrt(weights @ weights)

    def nearest(self, counts: np.ndarray | tuple, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, ties to the earlier place."""
        counts = np.asarray(counts, np.int64)
        rarer = counts[~self.common[counts[:, 0]]]
        terms, weights = self.vector(rarer if len(rarer) else counts)
        n_runs = self.term_starts[terms + 1] - self.term_starts[terms]
        runs, weights = _ranges(self.term_starts[terms], n_runs), np.repeat(weights.astype(np.float32), n_runs)
        blocks = self.run_blocks[runs]
        bound = np.bincount(blocks, weights * self.highest[runs], self.blocks)
        order = np.argsort(-bound, kind="stable")
        places, scores, least, at, step = np.empty(0, np.int64), np.empty(0), 1e-9, 0, 2
        # The best blocks first, then ever more at a time, as long as their bounds allow a better example.
        while at < self.blocks and bound[order[at]] >= least - 1e-6:
            visited = np.zeros(self.blocks, bool)
            visited[order[at : at + step]] = True
            inside = np.flatnonzero((visited & (bound >= least - 1e-6))[blocks])
            starts = self.run_starts[runs[inside]]
            sizes = self.run_starts[runs[inside] + 1] - starts
            postings = _ranges(starts, sizes)
            found = np.bincount(self.places[postings], np.repeat(weights[inside], sizes) * self.weights[postings])
            hits = np.flatnonzero(found)
            hits = hits[hits != skip]
            places, scores = np.concatenate([places, hits]), np.concatenate([scores, found[hits]])
            best = np.lexsort((places, -scores.round(6)))[:NEIGHBOURS]
            places, scores = places[best], scores[best]
            if len(scores) == NEIGHBOURS:
                least = scores.min()
            at, step = at + step, step * 4
        return places, scores

    def vote(self, places: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic neighbours, weighted by the square of their similarity."""
        weights = scores**2
        return float((weights @ self.toxic[places] + 0.01 * self.blank_score) / (weights.sum() + 0.01))

    @staticmethod
    def _margin(votes: np.ndarray) -> np.ndarray:
        votes = np.clip(votes, 1e-3, 1 - 1e-3)
        return np.log(votes / (1 - votes))

    def score(self, counts: np.ndarray | tuple) -> tuple[float, list[int]]:
        """Calibrated score of a text's term counts, and the ids of the nearest examples."""
        if not len(counts) or not len(self.ids):
            return self.blank_score, []
        places, scores = self.nearest(counts)
        slope, offset = self.scale
        margin = self._margin(np.array([self.vote(places, scores)]))
        return float(_sigmoid(slope * margin + offset)[0]), self.ids[places].tolist()


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            words = set((text or "").lower().split())
            (toxic if label else clean).update(set().union(*map(word_terms, words)))
    terms = list(toxic | clean)
    yield pd.DataFrame({"term": terms, "a": [toxic[t] for t in terms], "b": [clean[t] for t in terms]})


def learn(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ExampleIndex:
    """An index of up to ``EXAMPLES`` labelled texts, drawn by a hash of the id.

    Equal texts count once, as toxic if any of them is. Null labels are left out;
    without labelled texts every score is the same.
    """
    drawn = (
        labels.filter(F.col(toxic).isNotNull() & F.col(id).isNotNull())
        .select(F.col(id).alias("id"), (F.col(toxic) > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(EXAMPLES)
    )
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    sample = (
        texts.join(F.broadcast(drawn), "id")  # EXAMPLES rows at most
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("id").alias("id"))
        .persist()
    )
    try:
        n_toxic, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
        if not n:
            return ExampleIndex({}, np.zeros(0), [])
        terms = sample.mapInPandas(_count_terms, "term string, a long, b long").groupBy("term").agg(
            F.sum("a").alias("a"), F.sum("b").alias("b")
        )
        a, b, clean = F.col("a"), F.col("b"), n - n_toxic

        def part(seen, expected):
            return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

        both = (a + b) / F.lit(float(n))
        ratio = 2 * (
            part(a, both * n_toxic) + part(b, both * clean)
            + part(n_toxic - a, (1 - both) * n_toxic) + part(clean - b, (1 - both) * clean)
        )
        telling = (a + b >= LEAST_EXAMPLES) & (ratio >= LEAST_RATIO)
        known = (
            terms.select("term", (a + b).alias("n"), telling.alias("telling"), ratio.alias("ratio"))
            .filter(F.col("telling") | ~F.endswith("term", F.lit("*")))  # other word beginnings are left out
            .toPandas()  # the words of EXAMPLES texts
            .sort_values(["telling", "ratio", "term"], ascending=[False, False, True])
        )
        vocabulary = {term: k for k, term in enumerate(known["term"])}
        idf = (1 + np.log(n / known["n"].to_numpy())) * np.where(known["telling"], 1.0, ORDINARY)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids = TermIds(vocabulary)
            for batch in batches:
                counts = [ids.counts(t).ravel() for t in batch["text"]]
                yield pd.DataFrame({"id": batch["id"], "toxic": batch["toxic"], "counts": counts})

        rows = sample.mapInPandas(count, "id long, toxic int, counts array<int>").toPandas()
    finally:
        sample.unpersist()
    return ExampleIndex(vocabulary, idf, list(zip(rows["id"], rows["toxic"], rows["counts"], strict=True)), int(known["telling"].sum()))


def score(docs: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence``, the ids of the nearest labelled examples.

    Null and empty texts, and texts that share no word with an example, get the score of
    such examples and no evidence. Columns of these names are replaced.
    """

    @F.pandas_udf("score double, evidence array<long>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids = TermIds(index.vocabulary)
        for texts in batches:
            found = [index.score(ids.counts(t)) for t in texts]
            yield pd.DataFrame({"score": [s for s, _ in found], "evidence": [e for _, e in found]})

    return (
        docs.withColumn("_found", judge(F.col(text).cast("string")))
        .withColumns({"score": F.col("_found.score"), "evidence": F.col("_found.evidence")})
        .drop("_found")
    )

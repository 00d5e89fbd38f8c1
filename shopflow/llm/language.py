"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text becomes the normalised counts of its hashed character n-grams. Each hash has
an embedding; their weighted average goes through a linear layer and a softmax.
Embeddings and layer are trained together by stochastic gradient descent in numpy
on a bounded sample of labelled texts. Scores are calibrated on a held-out part, and
a score below the threshold found there means that the guess should not be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts in training, over all languages, and most per language.
SAMPLE_TEXTS = 2_400
TEXTS_PER_LANGUAGE = 500
#: Hash buckets for n-grams, a power of two.
BUCKET_BITS = 13
GRAM_SIZES = (1, 2, 3, 4)
DIMENSIONS = 16
EPOCHS = 12
#: Share of accepted guesses that must be right on held-out texts.
PRECISION = 0.99
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    points = (chr(x) for x in range(0x110000))
    return np.fromiter(map(str.isalpha, points), bool, 0x110000)


def subword_counts(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed n-gram counts over letters and gaps; None without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letters()[points]
    if not letters.any():
        return None
    points = np.concatenate([[32], np.where(letters, points, 32), [32]]).astype(np.uint64)
    counts = np.zeros(1 << BUCKET_BITS)
    grams = np.zeros(len(points), np.uint64)
    for size in range(1, max(GRAM_SIZES) + 1):
        grams = grams[: len(points) - size + 1] * np.uint64(0x100000001B3) + points[size - 1 :] + np.uint64(size)
        if size in GRAM_SIZES and len(grams):
            mixed = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
            counts += np.bincount(mixed.astype(np.int64), minlength=len(counts))
    return counts / np.sqrt(counts @ counts)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, one weight per bucket and language, and the least trusted score."""

    languages: tuple[str, ...]
    weights: np.ndarray
    offsets: np.ndarray
    accept_from: float

    def guess(self, text: str | None) -> tuple[str, float]:
        """Likeliest language and its probability; ``und`` and 0 for a text without letters."""
        counts = subword_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        scores = _softmax(counts @ self.weights + self.offsets)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: np.ndarray, labels: np.ndarray, languages: tuple[str, ...]) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the rows; calibrate on the rest."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(rows))
    held, fit = order[::5], order[np.arange(len(order)) % 5 > 0]
    if not len(fit):
        held = fit = order
    embeddings = rng.normal(0, 0.1, (rows.shape[1], DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    offsets = np.zeros(len(languages), np.float32)
    steps, done, batch = EPOCHS * -(-len(fit) // 32), 0, 32
    for _ in range(EPOCHS):
        rng.shuffle(fit)
        for at in range(0, len(fit), batch):
            x, y = rows[fit[at : at + batch]], labels[fit[at : at + batch]]
            rate, done = 3.0 * (1 - done / steps) / len(x), done + 1
            hidden = x @ embeddings
            error = _softmax(hidden @ layer + offsets)
            error[np.arange(len(x)), y] -= 1
            back = error @ layer.T
            layer -= rate * hidden.T @ error
            offsets -= rate * error.sum(axis=0)
            embeddings -= rate * x.T @ back
    weights = (embeddings @ layer).astype(float)
    margins, truth = rows[held] @ weights + offsets, labels[held]
    # One factor on all margins makes the probabilities match the held-out texts.
    factors = np.geomspace(0.1, 20, 40)
    loss = [-np.log(_softmax(f * margins)[np.arange(len(truth)), truth] + 1e-9).mean() for f in factors]
    factor = factors[int(np.argmin(loss))]
    scores = _softmax(factor * margins)
    top, right = scores.max(axis=1), scores.argmax(axis=1) == truth
    best_first = np.argsort(-top, kind="stable")
    good = np.flatnonzero(np.cumsum(right[best_first]) / np.arange(1, len(top) + 1) >= PRECISION)
    accept_from = float(top[best_first[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, factor * weights, factor * offsets.astype(float), accept_from)


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = [subword_counts(t) for t in batch["text"]]
        packed = [None if c is None else c.astype(np.float32).tobytes() for c in counts]
        yield pd.DataFrame({"lang": batch["lang"], "counts": packed})


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """A model of the labelled rows of ``docs``.

    Rows are sampled by a hash of ``key``, alike for every language, so a run on the
    same rows gives the same model. Without any labelled text every guess is ``und``.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().orderBy(F.desc("count"), lang).limit(SAMPLE_TEXTS).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0)
    wanted = min(TEXTS_PER_LANGUAGE, max(1, SAMPLE_TEXTS // len(sizes)))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, wanted / n))])
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.filter(draw < F.get(F.array(F.try_element_at(share, F.col(lang))), F.lit(0)))
    counted = sample.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).mapInPandas(
        _count_batches, "lang string, counts binary"
    )
    found = sorted((r.lang, bytes(r.counts)) for r in counted.filter("counts is not null").limit(2 * SAMPLE_TEXTS).collect())
    languages = tuple(sorted({x for x, _ in found}))
    if not languages:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0)
    rows = np.stack([np.frombuffer(x, np.float32) for _, x in found])
    return train(rows, np.array([languages.index(x) for x, _ in found]), languages)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``accepted`` from the whole text.

    Null texts and texts without letters get ``und``, score 0, not accepted.
    Columns of these names are replaced.
    """

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.guess(t) for t in texts], columns=["lang_pred", "score"])

    guess: Column = F.pandas_udf(run, "lang_pred string, score double")(F.col(text).cast("string"))
    return (
        docs.withColumn("_guess", guess)
        .withColumns(
            {
                "lang_pred": F.col("_guess.lang_pred"),
                "score": F.col("_guess.score"),
                "accepted": (F.col("_guess.lang_pred") != UNKNOWN) & (F.col("_guess.score") >= model.accept_from),
            }
        )
        .drop("_guess")
    )

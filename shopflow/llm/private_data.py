"""Personal data in texts: strict patterns, plus candidates chosen by boosted trees.

Strict patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers; these spans always count. High-recall generators
then propose further spans, which may overlap: numbers of seven or more digits in
any grouping, and spelled-out e-mail addresses. Boosted trees score each proposal
by its format and the words around it. Proposals above a threshold calibrated for
precision are added, the best first, where they overlap nothing chosen before.

Numbers that stand side by side look like one long number. Their parts, each made of
whole groups of digits, are overlapping proposals too, scored by trees of their own.
They count where no longer proposal was accepted, or where they split one completely.

The trees are trained on generated examples (``examples``), since no corpus here
labels personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.boosting import BoostedTrees, fit, threshold_for

KINDS = ("email", "ip", "card", "phone", "id")
SPANS = "array<struct<kind:string,start:int,end:int,score:double,strict:boolean>>"
#: Share of the accepted proposals that must be right on generated examples.
PRECISION = 0.995
#: Generated training examples.
EXAMPLES = 6_000
#: The same for parts of a run, where a wrong part mostly shares digits with a right one.
PART_PRECISION = 0.97
#: Most groups of a single digit in a part of a longer run of digits.
SINGLE_DIGITS = 2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+").match
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_card = re.compile(r"[0-9](?:[ -]?[0-9])++").finditer
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_number = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ()./-]{0,2}[0-9])++(?![A-Za-z])").finditer
_run = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+").finditer
_groups = re.compile("[0-9]+").finditer
_spelled = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:[\[(] ?at ?[\])]| at ) ?"
    r"[A-Za-z0-9-]++ ?(?:[\[(] ?dot ?[\])]| dot ) ?[A-Za-z]{2,}+",
    re.IGNORECASE,
).finditer


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(x)] for x in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # The part before each @ is read backwards, which stays linear on any text.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _domain(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _octets(text: str) -> bool:
    return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in text.split("."))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the strict matches, by kind and start."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _ip(text) if _octets(m[0])]
    found += [(2, *m.span()) for m in _card(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(3, *m.span()) for m in _phone(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def proposals(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of everything that might be personal data; may overlap."""
    found = []
    for m in _number(text):
        n = len(_digits(m[0]))
        if 7 <= n <= 19:
            groups = re.findall("[0-9]+", m[0])
            kind = 1 if len(groups) == 4 and m[0].count(".") == 3 else 2 if n >= 13 else 4 if n == 9 else 3
            found.append((kind, *m.span()))
    if "dot" in text or "DOT" in text:
        found += [(0, *m.span()) for m in _spelled(text)]
    return found


#: Words near a span that speak for or against personal data.
CUES = (
    ("phone", "call", "tel", "mobile", "fax", "whatsapp", "sms"),
    ("card", "visa", "mastercard", "amex", "credit", "debit"),
    ("ssn", "social", "passport", "licence", "license", "tax", "national"),
    ("mail", "contact", "write", "reach", "address", "ip", "host"),
    ("isbn", "version", "date", "order", "invoice", "item", "model", "price", "total", "page", "year", "part", "no"),
)
_cue = {word: k for k, words in enumerate(CUES) for word in words}
_near_words = re.compile("[A-Za-z]+").findall


def _cues(text: str, start: int) -> list[float]:
    near = [0.0] * len(CUES)
    for word in _near_words(text[max(0, start - 30) : start])[-4:]:
        if (k := _cue.get(word.lower())) is not None:
            near[k] = 1.0
    return near


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context of a span as numbers."""
    span = text[start:end]
    groups = [len(x) for x in re.findall("[0-9]+", span)]
    digits = _digits(span)
    near = _cues(text, start)
    shape = [*groups[:4], 0, 0, 0, 0][:4]
    year = bool(re.match("(?:1[89]|20)[0-9][0-9]", digits)) and groups[0] in (4, 8)
    return [
        kind,
        len(digits),
        len(groups),
        *shape,
        span.startswith("+"),
        "(" in span,
        span.count("."),
        span.count("-"),
        span.count(" "),
        span.count("/"),
        len(digits) > 1 and luhn(digits),
        digits[:1] in "3456",
        year,
        len(set(digits)),
        start > 0 and text[start - 1] in "$€£#=:.,-",
        end < len(text) and text[end] in "%°.,-/:" and text[end + 1 : end + 2].isdigit(),
        *near,
    ]


def parts(text: str, taken: frozenset[int] = frozenset()) -> tuple[list[tuple[int, int, int]], list[list[float]]]:
    """``(kind, start, end)`` and features of the parts of runs of digits, without ``taken`` characters."""
    found, rows = [], []
    for m in _run(text):
        groups = [g.span() for g in _groups(text, *m.span())]
        if re.match("[A-Za-z]", text[m.end() : m.end() + 1]):
            groups.pop()  # part of a word
        near = _cues(text, m.start())
        sizes = [b - a for a, b in groups]
        for i, (start, _) in enumerate(groups):
            if start > m.start() and text[start - 1] in "+(":
                start -= 1
            n = singles = 0
            for j in range(i, len(groups)):
                end = groups[j][1]
                n += sizes[j]
                singles += sizes[j] == 1
                if n > 19 or singles > SINGLE_DIGITS or not taken.isdisjoint(range(start, end)):
                    break
                if n < 7:
                    continue
                span, shape = text[start:end], sizes[i : j + 1]
                kind = 2 if n >= 13 else 4 if n == 9 else 3
                found.append((kind, start, end))
                rows.append([
                    kind,
                    n,
                    len(shape),
                    *[*shape, 0, 0, 0][:4],
                    shape[-1],
                    max(shape),
                    span[0] == "+",
                    "(" in span,
                    span.count("."),
                    span.count("-"),
                    span.count(" "),
                    span.count("/"),
                    n >= 13 and luhn(_digits(span)),
                    shape[0] in (4, 8) and text[groups[i][0] : groups[i][0] + 2] in ("18", "19", "20"),
                    sizes[i - 1] if i else 0,
                    sizes[j + 1] if j + 1 < len(sizes) else 0,
                    i > 0 and text[groups[i - 1][1]] in span,
                    j + 1 < len(sizes) and text[end] in span,
                    i > 0 and text[groups[i - 1][0] - 1] == "+",
                    *near,
                ])
    return found, rows


def _invented(rng: np.random.Generator, pattern: str) -> str:
    """The pattern with a digit for each 9, and one from 2 on for each N."""
    return "".join(str(rng.integers(10)) if c == "9" else str(rng.integers(2, 10)) if c == "N" else c for c in pattern)


def _pick(rng: np.random.Generator, options: tuple[str, ...]) -> str:
    return str(options[rng.integers(len(options))])


def examples(count: int = EXAMPLES, seed: int = 11) -> list[tuple[str, int, int, bool]]:
    """Generated ``(text, start, end, private)``: invented numbers and addresses between cue or filler words."""
    rng = np.random.default_rng(seed)
    pick, number = partial(_pick, rng), partial(_invented, rng)

    def card() -> str:
        body = str(rng.integers(3, 7)) + number("9" * 14)
        body += next(str(x) for x in range(10) if luhn(body + str(x)))
        return body if rng.random() < 0.3 else (" ", "-")[rng.integers(2)].join(body[k : k + 4] for k in range(0, 16, 4))

    phones = ("(N99) N99-9999", "N99-N99-9999", "N99.N99.9999", "+N9 99 9999 9999", "099 99 99 99 99", "N99 N99 9999")
    others = (
        "2099-09-09 09", "2099/09/09", "19990909", "N99 999 999", "999.999.999", "978-9-99-999999-9", "N.9.99.9999",
        "N999999", "99999999999", "0.99999999", "1999-2099", "N9999999999999", "99/99/2099", "99:99",
    )
    filler = ("the", "was", "of", "and", "with", "on", "about", "near", "then")
    made = []
    while len(made) < count:
        private = bool(rng.random() < 0.5)
        which = int(rng.integers(4))
        if private:
            span = (pick(phones), card, "N99-99-9999", "ab{0}9 at site{0} dot com".format(pick(filler)))[which]
            span = span() if callable(span) else number(span)
            cue = CUES[which] if rng.random() < 0.7 or which == 2 else filler
        else:
            span = number(pick(others))
            cue = CUES[4] if rng.random() < 0.5 else filler
        before = f"{pick(filler)} {pick(cue)}{pick((' ', ': ', ' is '))}"
        text = f"{before}{span} {pick(filler)}"
        # Only what the generators would propose is worth learning.
        made += [(text, a, b, private) for _, a, b in proposals(text)[:1]]
    return made[:count]


def side_by_side(count: int = EXAMPLES, seed: int = 12) -> list[tuple[str, set[tuple[int, int]]]]:
    """Generated texts of one to three invented numbers in a row, with the spans of the private ones."""
    rng = np.random.default_rng(seed)
    pick, number = partial(_pick, rng), partial(_invented, rng)

    def card() -> str:
        body = number("9" * 15)
        if rng.random() < 0.3:
            return body + number("9")  # mistyped or of another kind, but as private
        body += next(str(x) for x in range(10) if luhn(body + str(x)))
        return body if rng.random() < 0.4 else pick((" ", "-")).join(body[k : k + 4] for k in range(0, 16, 4))

    phones = (
        "(N99) N99-9999", "N99-N99-9999", "N99.N99.9999", "N99 N99 9999", "+9 (N99) N99-9999", "+9 N99 N99 9999",
        "+9-N99-N99-9999", "+N9 99 9999 9999", "+N9 9 99 99 99 99", "099 9999 9999", "09 99 99 99 99",
    )
    others = (
        "209N-09-19", "209N/09/19", "209N", "99", "999", "9999", "99999", "N9.99", "N99.N9.N99.99",
        "978-9-99-999999-9", "99/99/209N", "99 99 99 99 99 99", "N99 N99 N99 N99 N99", "9999 9999 9999 9999 9999 9999",
        "209N 209N 209N 209N 209N",
    )
    filler = ("the", "was", "of", "and", "with", "on", "about", "near", "then")
    made = []
    for _ in range(count):
        text, spans = f"{pick(filler)} {pick(filler if rng.random() < 0.5 else CUES[rng.integers(len(CUES))])} ", set()
        for _ in range(rng.integers(1, 4)):
            if rng.random() < 0.6:
                span = (number(pick(phones)), card(), number("N99-99-9999"))[rng.integers(3)]
                spans.add((len(text), len(text) + len(span)))
            else:
                span = number(pick(others))
            text += f"{span} "
        made.append((text + pick(filler), spans))
    return made


class Trees(NamedTuple):
    """The trees for whole proposals, and those for parts with their threshold."""

    whole: BoostedTrees
    part: BoostedTrees
    part_threshold: float


def _trained_on_parts() -> tuple[BoostedTrees, float]:
    rows, private = [], []
    for text, spans in side_by_side():
        found, described = parts(text)
        rows += described
        private += [(start, end) in spans for _, start, end in found]
    x, y = np.array(rows, float), np.array(private)
    model = fit(x, y, trees=80)
    held = np.arange(len(x)) % 5 == 0
    return model, threshold_for(model.probability(x[held]), y[held], PART_PRECISION)


@cache
def trained() -> tuple[Trees, float]:
    """The models and the score threshold of whole proposals, fitted on the generated examples."""
    made = examples()
    rows = np.array([features(t, proposals(t)[0][0], a, b) for t, a, b, _ in made], float)
    private = np.array([x[3] for x in made])
    model = fit(rows, private)
    held = np.arange(len(rows)) % 5 == 0
    return Trees(model, *_trained_on_parts()), threshold_for(model.probability(rows[held]), private[held], PRECISION)


def _best(found: list[tuple[int, int, int]], scores: np.ndarray, threshold: float) -> list[tuple[int, int, int, float, bool]]:
    """The proposals from the threshold on, the best first, that overlap none chosen before."""
    chosen, taken = [], set()
    for i in np.argsort(-scores, kind="stable"):
        kind, start, end = found[i]
        if scores[i] < threshold:
            break
        if taken.isdisjoint(range(start, end)):
            taken.update(range(start, end))
            chosen.append((kind, start, end, float(scores[i]), False))
    return chosen


def spans_of(text: str, model: Trees, threshold: float) -> list[tuple[str, int, int, float, bool]]:
    """``(kind, start, end, score, strict)`` of all personal data in a text, by kind and start."""
    strict = strict_spans(text)
    chosen = [(k, a, b, 1.0, True) for k, a, b in strict]
    taken = frozenset(k for _, a, b in strict for k in range(a, b))
    free = [x for x in proposals(text) if taken.isdisjoint(range(*x[1:]))]
    if free:
        free = _best(free, model.whole.probability(np.array([features(text, *x) for x in free], float)), threshold)
    found, rows = parts(text, taken)
    split = _best(found, model.part.probability(np.array(rows, float)), model.part_threshold) if found else []
    part_at = {k: part for part in split for k in range(*part[1:3])}
    dropped = set()
    for x in free:
        inside = {part_at[k] for k in range(*x[1:3]) if k in part_at}
        if len(inside) < 2 or any(text[k].isdigit() and k not in part_at for k in range(*x[1:3])):
            chosen.append(x)
            dropped |= inside
    chosen += [part for part in split if part not in dropped]
    return [(KINDS[k], *rest) for k, *rest in sorted(chosen)]


def find(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the id and ``spans``: kind, start and end in code points (end exclusive), score, strict.

    Spans are ordered by kind, then start. Null and empty texts have none. Every
    row is handled alone, so repeated rows repeat their result; other columns are
    not read.
    """
    model, threshold = trained()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "score", "strict")
        for batch in batches:
            found = [[dict(zip(names, x, strict=True)) for x in spans_of(t or "", model, threshold)] for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "spans": found})

    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}"
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id)


def masked(text: str, spans: list[tuple[str, int, int, float, bool]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with personal data in the text replaced; null texts stay null."""
    model, threshold = trained()

    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked(t, spans_of(t, model, threshold)), na_action="ignore")

    return docs.withColumn(text, F.pandas_udf(run, "string")(F.col(text).cast("string")))

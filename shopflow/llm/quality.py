"""Quality rules as a short-circuit cascade, in built-in Spark expressions only.

Every rule is a condition under which a text is rejected. A text is kept when no
rule rejects it, so the order of the rules never changes what is kept; it only
decides how much work a rejected text costs. ``order_rules`` times each rule on a
sample and counts what it rejects there, and puts the rules with the most
rejections per second first. ``reject_reason`` then tests them as one ``CASE``,
which stops at the first rule that applies.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import SPACES, let, split_words, whole_text

#: Characters that mark markup or table junk when there are many of them.
SYMBOLS = "#*$%&|<>"
#: Words per window when looking for repeated passages within one text.
WINDOW = 5
#: Fewest words of a usable text.
MIN_WORDS = 10
#: Most words, in percent, that may lie in repeated windows.
MAX_REPEATED_PERCENT = 20
#: Most symbols per hundred words.
MAX_SYMBOL_PERCENT = 10
#: Most lines, in percent, that may repeat an earlier line.
MAX_DUPLICATE_LINE_PERCENT = 40
#: Mean word lengths of running text.
MEAN_WORD_LENGTH = (2, 16)
#: Texts on which the rules are timed, their greatest length, the share they are drawn from
#: (one in so many) and the rounds over them. Only the order of the rules depends on these.
SAMPLE_TEXTS = 400
SAMPLE_LENGTH = 20_000
SAMPLE_SHARE = 16
SAMPLE_REPEATS = 20
#: Columns that ``measure`` adds.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Measures:
    """What the rules look at: columns, or expressions evaluated only when a rule needs them."""

    text: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column


@dataclass(frozen=True)
class Rule:
    """A named condition under which a text is rejected."""

    name: str
    rejects: Callable[[Measures], Column]


def word_chars(words: Column) -> Column:
    """Code points in an array of words."""
    return F.length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column) -> Column:
    """How many characters of ``SYMBOLS`` a text holds."""
    return F.regexp_count(whole_text(text), F.lit(f"[{SYMBOLS}]")).cast("long")


def _lines(text: Column) -> Column:
    """Lines with at least one word."""
    return F.filter(F.split(whole_text(text), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return let(_lines(text), lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the array.

    Windows are compared by a 64-bit hash. Only texts with an equal pair of
    windows are sorted to find the positions.
    """

    def covered(windows: Column) -> Column:
        # Sorting (hash, position) brings equal windows together.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ordered,
            lambda s: F.transform(
                F.filter(
                    F.transform(
                        s,
                        lambda x, k: F.struct(
                            x["i"].alias("i"),
                            (
                                F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
                                | F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                            ).alias("twice"),
                        ),
                    ),
                    lambda x: x["twice"],
                ),
                lambda x: x["i"],
            ),
        )
        # A window adds the words up to the next repeated window, five at most.
        return let(
            F.sort_array(repeated),
            lambda p: F.aggregate(
                F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    def counted(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        windows = F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return let(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)),
        )

    return let(F.transform(words, lambda w: F.xxhash64(w)), counted)


def measures_of(text: Column, words: Column) -> Measures:
    """Every measure as an expression over a text and its words."""
    return Measures(
        text=text,
        n_words=F.size(words).cast("long"),
        word_chars=word_chars(words),
        n_symbols=symbol_count(text),
        n_dup_lines=duplicate_lines(text),
        n_repeat_words=repeated_words(words),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    Null, empty and blank texts get zeros. Columns of these names are replaced.
    """
    split = docs.withColumn("_words", split_words(F.col(text)))
    found = measures_of(F.col(text), F.col("_words"))
    return split.withColumns({name: getattr(found, name) for name in COUNTS}).drop("_words")


def too_short(m: Measures) -> Column:
    return m.n_words < MIN_WORDS


def too_repetitive(m: Measures) -> Column:
    return 100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words


STANDARD_RULES = [
    Rule("few_words", too_short),
    Rule("symbols", lambda m: 100 * m.n_symbols > MAX_SYMBOL_PERCENT * m.n_words),
    Rule(
        "word_length",
        lambda m: ~m.word_chars.between(MEAN_WORD_LENGTH[0] * m.n_words, MEAN_WORD_LENGTH[1] * m.n_words),
    ),
    Rule(
        "duplicate_lines",
        lambda m: 100 * m.n_dup_lines > MAX_DUPLICATE_LINE_PERCENT * F.size(_lines(m.text)),
    ),
    Rule("repeated_words", too_repetitive),
    Rule("no_letters", lambda m: ~F.coalesce(m.text.rlike(r"\p{L}"), F.lit(False))),
]


def order_rules(docs: DataFrame, rules: list[Rule], text: str = "text") -> list[Rule]:
    """The rules by rejections per second on a sample of the texts, best first.

    The sample holds up to ``SAMPLE_TEXTS`` texts of at most ``SAMPLE_LENGTH`` characters,
    drawn by a hash. A rule's cost is how much longer it takes for ``SAMPLE_REPEATS`` more
    rounds over them, so the time to start a job doesn't count. Without a sample, as on
    very small tables, the rules keep their order. No order changes what is kept.
    """
    whole = docs.select(F.col(text).cast("string").alias("text"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(SAMPLE_SHARE)) == 0
    texts = whole.filter(drawn & (F.length("text") <= SAMPLE_LENGTH)).take(SAMPLE_TEXTS)
    if not texts:
        return rules
    sample = docs.sparkSession.createDataFrame(texts, "text string")
    worth = {}
    for rule in rules:
        taken, rejected = [], 0
        for rounds in (1, 1, 1 + SAMPLE_REPEATS):  # the first also compiles the rule
            began = time.monotonic()
            repeated = sample.select("text", F.explode(F.sequence(F.lit(1), F.lit(rounds))))
            rejected = repeated.agg(F.count_if(_over_text(F.col("text"), rule.rejects))).first()[0]
            taken.append(time.monotonic() - began)
        worth[rule.name] = rejected / max(taken[2] - taken[1], 1e-3)
    return sorted(rules, key=lambda rule: (-worth[rule.name], rule.name))


def _over_text(text: Column, body: Callable[[Measures], Column]) -> Column:
    """``body`` over the measures of a text that is split once."""
    return let(split_words(text), lambda words: body(measures_of(text, words)))


def reject_reason(rules: list[Rule], m: Measures) -> Column:
    """Name of the first rule that rejects the row, null if none does.

    Which of several applying rules is named depends on the order of the rules.
    """
    first, *rest = rules
    reason = F.when(first.rejects(m), F.lit(first.name))
    for rule in rest:
        reason = reason.when(rule.rejects(m), F.lit(rule.name))
    return reason


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text no standard rule rejects, with all their columns.

    Null, empty and blank texts are rejected; equal rows share one verdict.
    """
    rules = order_rules(docs, STANDARD_RULES, text)
    return docs.filter(_over_text(F.col(text), lambda m: reject_reason(rules, m)).isNull())


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measures of every row with ``base_failed`` and the cascade's verdict ``kept``."""
    rules = order_rules(docs, STANDARD_RULES, text)
    m = Measures(text=F.col(text), **{name: F.col(name) for name in COUNTS})
    return measure(docs, text).withColumns(
        {"base_failed": too_short(m) | too_repetitive(m), "kept": reject_reason(rules, m).isNull()}
    )

"""URL filter: many pattern rules, of which each URL runs only a few.

A rule is found by one of the whole words that every URL it fits must hold: the one
that the fewest URLs of the table hold. The words of a URL fetch the rules filed under
them, and only these run their regular expressions. Rules without such a word run always.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import saved

#: Rules sent to the tasks at a time; longer lists take more passes.
RULES_AT_ONCE = 200_000
ALLOW, BLOCK = "allow", "block"
_words = re.compile("[A-Za-z0-9]+").findall
_BORDER = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


@dataclass(frozen=True)
class Rule:
    """A verdict for all URLs that fit a text.

    ``example.org/en/`` fits that host, its subdomains and all paths that start with
    ``/en/``. A text with a star is compared with the whole host and path: ``*`` stands
    for any characters, and ``^`` for the start or end of a word.
    """

    text: str
    verdict: str = BLOCK

    @property
    def general(self) -> bool:
        return "*" in self.text

    @cached_property
    def fits(self):
        """The compiled expression's match function; compiled when a URL first fetches the rule."""
        if not self.general:
            return re.compile(r"(?:[^/]*\.)?" + re.escape(self.text)).match
        parts = {"*": ".*", "^": _BORDER}
        return re.compile("".join(parts.get(c) or re.escape(c) for c in self.text), re.DOTALL).fullmatch

    def words(self) -> set[str]:
        """Lower-case words that every fitting URL holds as a whole."""
        text = self.text if self.general else self.text + "*"
        return {w.lower() for w in re.findall("(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])", text)}

    def __getstate__(self) -> dict:
        return {"text": self.text, "verdict": self.verdict}


def _blocked(*texts: str) -> list[Rule]:
    return [Rule(text) for text in texts]


#: Pages that hold little text worth learning from, whoever runs the site.
GENERAL_RULES = [
    *_blocked("*^casino^*", "*^poker^*", "*^slots^*", "*^betting^*", "*^bets^*", "*^jackpot^*"),
    *_blocked("*^ads^*", "*^adserver^*", "*^adservice^*", "*^banners^*"),
    *_blocked("*^porn^*", "*^xxx^*", "*^escort^*"),
    *_blocked("*/login^*", "*/signin^*", "*/signup^*", "*/checkout^*", "*/wp-admin/*"),
    *_blocked("*/*.jpg", "*/*.jpeg", "*/*.png", "*/*.gif", "*/*.mp4", "*/*.zip", "*/*.exe", "*/*.css", "*/*.js"),
]


@dataclass
class RuleIndex:
    """Rules by their rarest word; ``counts`` tells how many URLs hold a word."""

    rules: list[Rule]
    counts: dict[str, int]
    by_word: dict[str, list[Rule]] = field(default_factory=dict)
    always: list[Rule] = field(default_factory=list)

    def __post_init__(self):
        for rule in self.rules:
            words = rule.words()
            if words:
                rarest = min(words, key=lambda w: (self.counts.get(w, 0), w))
                self.by_word.setdefault(rarest, []).append(rule)
            else:
                self.always.append(rule)

    def best(self, place: str) -> Rule | None:
        """The rule that decides on a host and path: a site's before a general one, then the longest."""
        fetched = [r for w in {w.lower() for w in _words(place)} for r in self.by_word.get(w, ())]
        fitting = [r for r in (*fetched, *self.always) if r.fits(place)]
        return max(fitting, key=_rank, default=None)


def _rank(rule: Rule) -> tuple:
    return not rule.general, len(rule.text), rule.text


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z made lower case) and path of a URL; both empty without ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def _word_counts(places: DataFrame, wanted: set[str]) -> dict[str, int]:
    """How many URLs hold each of the rules' words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for place in batch["place"]:
                counts.update(wanted.intersection(w.lower() for w in _words(place)))
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    found = places.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in found.collect()}  # one row per word of the rules


def judge(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of each URL.

    ``rule`` is the text of the rule that decided: of all that fit, one for a site goes
    before a general one, and then the longest wins. Without a rule it is null and the URL
    is allowed, as are null URLs and those without a host. Rows are judged alone, so
    repeated rows get equal verdicts; columns with the added names are replaced.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path, "rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})
    rules = sorted(set(rules), key=_rank)
    for at in range(0, len(rules), RULES_AT_ONCE):
        # Later parts hold the rules that win, so a rule found there replaces an earlier one.
        part = rules[at : at + RULES_AT_ONCE]
        judged = judged if at == 0 else saved(judged, "urls")
        place = F.concat("host", "path")
        index = RuleIndex(part, _word_counts(judged.select(place.alias("place")), set().union(*(r.words() for r in part))))
        found = F.col("_found")
        decided = {c: F.coalesce(found[c], c) for c in ("rule", "verdict")}
        judged = judged.withColumn("_found", _decide(index)(place)).withColumns(decided).drop("_found")
    return judged


def _decide(index: RuleIndex):
    @F.pandas_udf("rule string, verdict string")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for places in batches:
            found = [index.best(place) for place in places]
            yield pd.DataFrame({"rule": [r and r.text for r in found], "verdict": [r and r.verdict for r in found]})

    return decide

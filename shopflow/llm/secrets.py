"""Secrets in texts, found through a trigram index, in built-in Spark expressions only.

Each rule's regular expression is turned into a Boolean query over trigrams: every
string that a match must hold gives its trigrams. The inverted index has the postings
of just these trigrams. Intersecting the postings gives the texts that can match at
all, and only those are verified with the expression. Rules that demand no trigram
scan every text.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import let, whole_text

#: Strings followed at once while deriving a query, and most characters of a set that count as strings.
MOST_STRINGS = 64
MOST_CHARACTERS = 6


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    strict: bool = False


RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
        strict=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18, strict=True),
    # Sixteen or more in a row are the runs of sixteen characters and more.
    SecretRule("hex", r"[0-9a-f]{16,}", least=16, strict=True),
    SecretRule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("service", r"AIza[0-9A-Za-z_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[k : k + 3] for k in range(len(text) - 2))


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Clauses that every match fulfils: of each clause, all trigrams of at least one member.

    Trigrams are in lower case. An empty list means that no trigram is mandatory.
    """
    clauses: list[set[frozenset[str]]] = []

    def close(strings: set[str]) -> set[str]:
        if strings and min(map(len, strings)) >= 3:
            clauses.append({_trigrams(s) for s in strings})
        return {""}

    def exact(part) -> set[str] | None:
        """All strings that a parsed part can match, if they are few."""
        strings = {""}
        for kind, value in part:
            if kind is sre.LITERAL:
                more = {chr(value).lower()}
            elif kind is sre.IN and len(value) <= MOST_CHARACTERS and all(k is sre.LITERAL for k, _ in value):
                more = {chr(v).lower() for _, v in value}
            elif kind is sre.SUBPATTERN:
                more = exact(value[-1])
            elif kind is sre.BRANCH:
                options = [exact(x) for x in value[1]]
                more = None if None in options else set().union(*options)
            elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[1] == 1:
                more = exact(value[2])
                more = more and more | {""}
            else:
                more = None
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    strings = {""}
    for item in parser.parse(pattern):
        more = exact([item])
        if more is None or len(strings) * len(more) > MOST_STRINGS or "" in more and min(map(len, strings)) >= 3:
            strings = close(strings)
        else:
            strings = {a + b for a in strings for b in more}
    close(strings)
    return clauses


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index rows (trigram, id, mark) of texts that hold one of the trigrams, in any case."""
    low = docs.select("id", "mark", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in trigrams]))
    return low.select(F.explode(held).alias("trigram"), "id", "mark")


def candidates(index: DataFrame, queries: dict[str, list[set[frozenset[str]]]]) -> DataFrame:
    """Rows (id, mark, rules): for each text the rules whose trigram query it fulfils."""

    def fulfils(clauses: list[set[frozenset[str]]]) -> Column:
        result = F.lit(True)
        for clause in clauses:
            either = F.lit(False)
            for grams in sorted(clause, key=sorted):
                every = F.array(*map(F.lit, sorted(grams)))
                either = either | (F.size(F.array_intersect(F.col("held"), every)) == len(grams))
            result = result & either
        return result

    held = index.groupBy("id", "mark").agg(F.collect_set("trigram").alias("held"))
    rules = F.array_compact(F.array(*[F.when(fulfils(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("id", "mark", rules.alias("rules")).filter(F.size("rules") > 0)


def matches(text: Column, rule: SecretRule, place: int) -> Column:
    """Spans of a rule in a text: start, place of the rule, end, kind, strict; in code points.

    Spark returns the matches and the text between them; their lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    empty = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,strict:boolean>>")

    def located(parts: Column) -> Column:
        found = F.aggregate(
            parts["whole"],
            F.struct(F.lit(0).alias("k"), F.lit(0).alias("at"), empty.alias("spans")),
            lambda done, whole: let(
                done["at"] + F.length(F.get(parts["between"], done["k"])),
                lambda start: F.struct(
                    (done["k"] + 1).alias("k"),
                    (start + F.length(whole)).alias("at"),
                    F.when(
                        F.length(F.get(parts["value"], done["k"])) >= rule.least,
                        F.array_append(
                            done["spans"],
                            F.struct(
                                start.alias("start"),
                                F.lit(place).alias("place"),
                                (start + F.length(whole)).alias("end"),
                                F.lit(rule.kind).alias("kind"),
                                F.lit(rule.strict).alias("strict"),
                            ),
                        ),
                    )
                    .otherwise(done["spans"])
                    .alias("spans"),
                ),
            ),
        )
        return found["spans"]

    parts = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.split(text, rule.pattern).alias("between"),
    )
    return F.when(F.regexp_like(text, pattern), let(parts, located)).otherwise(empty)


def find(docs: DataFrame, id: str = "doc_id", text: str = "text", rules: list[SecretRule] | None = None) -> DataFrame:
    """Per row the id and ``spans`` by start, then rule: start, place, end, kind, strict.

    Positions count code points, the end is exclusive. Null and empty texts have no
    spans; repeated rows repeat their result; other columns are not read.
    """
    rules = rules or RULES
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    place = {r.kind: k for k, r in enumerate(rules)}
    rows = docs.select(F.col(id).alias("id"), whole_text(F.col(text)).alias("text")).withColumn("mark", F.xxhash64("text"))
    scanned = F.concat(*[matches(F.col("text"), r, place[r.kind]) for r in rules if not queries[r.kind]] or [F.array()])
    out = rows.select("id", "mark", scanned.alias("spans"))
    indexed = {kind: query for kind, query in queries.items() if query}
    if indexed:
        grams = sorted({g for query in indexed.values() for clause in query for member in clause for g in member})
        likely = candidates(postings(rows, grams), indexed).select(
            F.col("id").alias("_id"), F.col("mark").alias("_mark"), "rules"
        )
        verified = (
            rows.join(likely, F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")))
            .select(
                "_id",
                "_mark",
                F.concat(
                    *[
                        F.when(F.array_contains("rules", r.kind), matches(F.col("text"), r, place[r.kind])).otherwise(
                            F.array()
                        )
                        for r in rules
                        if r.kind in indexed
                    ]
                ).alias("more"),
            )
            .filter(F.size("more") > 0)
            .groupBy("_id", "_mark")
            .agg(F.first("more").alias("more"))  # rows of one id and text have the same spans
        )
        out = out.join(
            verified, F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left"
        ).withColumn("spans", F.concat("spans", F.coalesce("more", F.array())))
    return out.select(F.col("id").alias(id), F.sort_array("spans").alias("spans"))

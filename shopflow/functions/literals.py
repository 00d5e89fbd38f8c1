"""Python-literal text in nested cells, decoded and encoded with Spark built-ins.

A staged run stores nested values (ratings, item lists, names, addresses) as
the text of Python literals: ``{'rate': 4.2, 'count': 17}``, strings in single
or double quotes with backslash escapes, ``None``, ``True`` and ``False``.

Decoding rewrites that text into JSON token by token and parses it with
``from_json`` in FAILFAST mode, all inside the JVM:

* the text is split into tokens (quoted strings, punctuation, bare words);
  white space between tokens is dropped;
* inside strings, ``\\'`` becomes ``'``, a bare ``"`` is escaped, ``\\xNN``
  becomes ``\\u00NN`` and ``\\UNNNNNNNN`` a UTF-16 surrogate pair; the other
  escapes are already JSON;
* the bare words ``None``, ``True`` and ``False`` become ``null``, ``true``
  and ``false``.

Text that is not such a literal yields invalid JSON and fails the job.
Replacing quote characters wholesale would break apostrophes, so it is never
done.

Encoding goes the other way: ``to_json`` text is already a valid Python literal
once the bare words ``null``, ``true`` and ``false`` are renamed, because JSON
string escapes are a subset of Python's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens of a literal: single-quoted string, double-quoted string, one
# punctuation character, a run of other non-space characters (numbers and
# bare words), or a stray quote that opens no complete string.
TOKEN_PATTERN = (
    r"""(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[{}\[\]:,]|[^\s'"{}\[\]:,]+|['"]"""
)

# Pieces of a string body: an escape sequence, a bare double quote, or a run
# of ordinary characters.
CHUNK_PATTERN = r"""(?s)\\U[0-9a-fA-F]{8}|\\x[0-9a-fA-F]{2}|\\.|"|[^\\"]+"""

# Bare words of Python literals and their JSON spelling.
PYTHON_TO_JSON_WORDS = {"None": "null", "True": "true", "False": "false"}
JSON_TO_PYTHON_WORDS = {"null": "None", "true": "True", "false": "False"}


def _surrogate_pair(chunk: Column) -> Column:
    """JSON escape(s) for a ``\\UNNNNNNNN`` escape."""
    cp = F.conv(F.substring(chunk, 3, 8), 16, 10).cast("long")
    off = cp - F.lit(0x10000)
    hi = F.lit(0xD800) + F.shiftright(off, 10)
    lo = F.lit(0xDC00) + off.bitwiseAND(F.lit(0x3FF))

    def hex4(v: Column) -> Column:
        return F.lpad(F.lower(F.hex(v)), 4, "0")

    return F.when(cp < 0x10000, F.concat(F.lit("\\u"), hex4(cp))).otherwise(
        F.concat(F.lit("\\u"), hex4(hi), F.lit("\\u"), hex4(lo))
    )


def _string_token_to_json(token: Column) -> Column:
    body = F.substring(token, F.lit(2), F.length(token) - 2)
    chunks = F.regexp_extract_all(body, F.lit(CHUNK_PATTERN), 0)
    mapped = F.transform(
        chunks,
        lambda ch: F.when(ch == F.lit("\\'"), F.lit("'"))
        .when(ch == F.lit('"'), F.lit('\\"'))
        .when(ch.startswith("\\x"), F.concat(F.lit("\\u00"), F.substring(ch, 3, 2)))
        .when(ch.startswith("\\U"), _surrogate_pair(ch))
        .otherwise(ch),
    )
    return F.concat(F.lit('"'), F.array_join(mapped, ""), F.lit('"'))


def python_literal_to_json(col: Column | str) -> Column:
    """JSON text of a Python-literal text column (null stays null).

    Tokens stay apart, so that neighbours such as ``1 7`` do not become one number.
    Blank text and JSON's own bare words, which are no Python literals, fail the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)

    def convert(tok: Column) -> Column:
        is_string = (F.length(tok) >= 2) & (
            (tok.startswith("'") & tok.endswith("'")) | (tok.startswith('"') & tok.endswith('"'))
        )
        word = None
        for py, js in PYTHON_TO_JSON_WORDS.items():
            cond = tok == F.lit(py)
            word = F.when(cond, F.lit(js)) if word is None else word.when(cond, F.lit(js))
        return F.when(is_string, _string_token_to_json(tok)).otherwise(word.otherwise(tok))

    foreign = [F.lit(word) for word in JSON_TO_PYTHON_WORDS]
    is_literal = (F.size(tokens) > 0) & ~F.arrays_overlap(tokens, F.array(*foreign))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        is_literal, F.array_join(F.transform(tokens, convert), " ")
    ).otherwise(F.raise_error(F.lit("text is not a Python literal")).cast("string"))


def decode_literal(col: Column | str, schema: T.DataType) -> Column:
    """Decode Python-literal text into ``schema``; malformed text fails the job.

    The parser would ignore text after the first value, so the value is parsed as
    the first of two list elements.
    """
    pair = F.from_json(
        F.concat(F.lit("["), python_literal_to_json(col), F.lit(",null]")), T.ArrayType(schema), {"mode": "FAILFAST"}
    )
    return F.get(
        F.transform(
            F.array(pair),
            lambda values: F.when(F.coalesce(F.size(values), F.lit(2)) == 2, F.get(values, F.lit(0))).otherwise(
                F.raise_error(F.lit("text is more than one Python literal")).cast(schema)
            ),
        ),
        F.lit(0),
    )


def json_to_python_literal(col: Column | str) -> Column:
    """Rename JSON's bare words in JSON text, giving a valid Python literal."""
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)

    def convert(tok: Column) -> Column:
        expr = None
        for js, py in JSON_TO_PYTHON_WORDS.items():
            cond = tok == F.lit(js)
            expr = F.when(cond, F.lit(py)) if expr is None else expr.when(cond, F.lit(py))
        return expr.otherwise(tok)

    return F.array_join(F.transform(tokens, convert), "")


def encode_literal(col: Column | str) -> Column:
    """Python-literal text of a nested column (struct or array); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        json_to_python_literal(F.to_json(c, {"ignoreNullFields": "false"}))
    )

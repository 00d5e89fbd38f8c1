"""Byte-level BPE: encoding with a lazily built transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes exactly if each two neighbours
are the encoding of theirs. That makes encoding a finite-state problem. A state of
the transducer is a set of readings: the part of a token read so far, the token
before it, and the tokens not yet written. Reading a byte extends every reading;
the tokens on which all readings agree are written at once. Readings are never
longer than the longest token, so a token is written after bounded lookahead.
States and steps are built when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How a text is cut into pieces, each encoded alone.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, and pairs of tokens, remembered per Python worker before starting afresh.
MEMORY = 800_000
#: Transducer steps kept per Python worker before starting afresh.
KEPT_STEPS = 200_000
#: Bytes up to which the rest of a new piece may be read without building states.
SHORT_PIECE = 64
#: Marks that often follow a word and are pieces of their own there.
MARKS = frozenset(".,;:!?")
#: Tokens decoded at a time.
CHUNK = 8_192
#: Rows whose ids and decoded texts a Python worker holds at a time.
ROWS_AT_ONCE = 256


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """Content of a rank file: a base64 token and its id per line.

    The default is ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``. It
    is read once on the driver; a vocabulary has a fixed size of about 1 MB.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return lines.read()


class State:
    """A set of readings, with the steps known so far."""

    __slots__ = ("final", "readings", "steps")

    def __init__(self, readings: tuple, final: tuple[int, ...]):
        self.readings, self.final = readings, final
        self.steps: dict[int, tuple[State, tuple[int, ...]] | None] = {}


class Words(dict):
    """Packed ids of words after a fixed start, remembered for up to ``limit`` short words."""

    def __init__(self, encode: Callable[[str], bytes], start: str = "", limit: int = MEMORY):
        super().__init__()
        self.encode, self.start, self.limit = encode, start, limit
        self.marks = {mark: encode(mark) for mark in MARKS}

    def __missing__(self, word: str) -> bytes:
        mark = self.marks.get(word[-1:])
        if mark and word[:-1].isalpha():
            # Letters and the mark after them are separate pieces.
            return self[word[:-1]] + mark
        ids = self.encode(self.start + word)
        if len(word) <= SHORT_PIECE:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Text to token ids for one rank file."""

    def __init__(self, ranks: bytes, memory: int = MEMORY):
        self.ranks, self.memory = read_tokens(ranks), memory
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(PIECES).findall
        self.space_run = regex.compile(r"\s\x20").search
        self.joins: dict[int, tuple[int, ...]] = {}
        self.fits: dict[int, bool] = {}
        # A trie of the tokens: the node after a node and a byte, each node's token, and whether longer ones follow.
        self.children: dict[int, int] = {}
        self.token_at, self.inner = [-1], [True]
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                self.inner[node] = True
                after = self.children.get(node << 8 | byte)
                if after is None:
                    after = self.children[node << 8 | byte] = len(self.token_at)
                    self.token_at.append(-1)
                    self.inner.append(False)
                node = after
            self.token_at[node] = rank
        self._restart()
        self.words = Words(self._encode_pieces, limit=memory)
        self.spaced_words = Words(self._encode_pieces, " ", memory)

    def _restart(self) -> None:
        self.states: dict[tuple, State] = {}
        self.step_count = 0
        self.start = State(((0, -1, ()),), ())

    def join(self, token: int) -> tuple[int, ...]:
        """The two tokens whose join made this one; () for a byte, or more than two if BPE never makes it."""
        parts = self.joins.get(token)
        if parts is None:
            whole = self.tokens[token]
            pieces = [whole[k : k + 1] for k in range(len(whole))]
            while len(pieces) > 2:
                ranks = [self.ranks.get(a + b, token) for a, b in zip(pieces, pieces[1:])]
                low = min(ranks)
                if low >= token:
                    break
                k = ranks.index(low)
                pieces[k : k + 2] = [pieces[k] + pieces[k + 1]]
            parts = self.joins[token] = tuple(self.ranks[x] for x in pieces) if len(whole) > 1 else ()
        return parts

    def follows(self, before: int, token: int) -> bool:
        """Whether BPE puts ``token`` right after ``before`` (-1: at the start of a piece).

        The joins inside both tokens are undone from the last to the first. BPE
        keeps the tokens apart if at no time the two that touch could have been
        joined before the join undone last; of equal joins, the left comes first.
        """
        if len(self.join(token)) > 2:
            return False
        if before < 0:
            return True
        left, right, undone = before, token, 1 << 60
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < undone:
                return False
            inside_left, inside_right = self.join(left), self.join(right)
            if inside_left and (left > right or not inside_right):
                undone, left = left, inside_left[1]
            elif inside_right:
                undone, right = right + 1, inside_right[0]
            else:
                return True

    def fit(self, before: int, token: int) -> bool:
        """``follows``, remembered."""
        pair = (before + 1) << 32 | token
        fits = self.fits.get(pair)
        if fits is None:
            if len(self.fits) >= self.memory:
                self.fits.clear()
            fits = self.fits[pair] = self.follows(before, token)
        return fits

    def _step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        readings, closed = [], None
        for node, before, waiting in state.readings:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at[node]
            if closed is None and token >= 0 and self.fit(before, token):
                closed = (0, token, (*waiting, token))
            if self.inner[node]:
                readings.append((node, before, waiting))
        readings.append(closed)
        agreed = closed[2]
        for _, _, waiting in readings:
            if waiting != agreed:
                n = 0
                for x, y in zip(agreed, waiting):
                    if x != y:
                        break
                    n += 1
                agreed = agreed[:n]
        if agreed:
            n = len(agreed)
            readings = [(node, before, waiting[n:]) for node, before, waiting in readings]
        key = tuple(readings)
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = State(key, key[-1][2])
        self.step_count += 1
        step = state.steps[byte] = (target, agreed)
        return step

    def _finish(self, piece: bytes, ids: list[int]) -> list[int]:
        """All tokens of a short piece whose first ones are ``ids``, without building states.

        The longest token that fits is tried first. Only one sequence of fitting
        tokens leads to a position, so a position without a way on is never tried again.
        """
        ranks, known, size, before = self.ranks, self.fits, len(piece), ids[-1] if ids else -1
        at, dead = sum(len(self.tokens[token]) for token in ids), set()
        end = min(size, at + self.longest)
        while at < size:
            while end > at:
                token = ranks.get(piece[at:end])
                if token is not None and end not in dead:
                    fits = known.get((before + 1) << 32 | token)
                    if fits or fits is None and self.fit(before, token):
                        break
                end -= 1
            if end > at:
                ids.append(token)
                at, before, end = end, token, min(size, end + self.longest)
            else:
                dead.add(at)
                end = at - 1
                at -= len(self.tokens[ids.pop()])
                before = ids[-1] if ids else -1
        return ids

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if self.step_count > KEPT_STEPS:
            self._restart()
        state, ids, short = self.start, [], len(piece) <= SHORT_PIECE
        for byte in piece:
            step = state.steps.get(byte)
            if step is None:
                if short and byte not in state.steps:
                    # Most new words occur once: a step is built when it is needed again.
                    state.steps[byte] = None
                    return self._finish(piece, ids)
                step = self._step(state, byte)
            state = step[0]
            if step[1]:
                ids += step[1]
        ids += state.final
        return ids

    def _encode_pieces(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(text):
            ids += self.encode_piece(piece.encode("utf-8"))
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers.

        No piece reaches across a single space from behind, so the parts between
        single spaces are encoded, and remembered, alone.
        """
        if self.space_run(text):
            return self._encode_pieces(text)
        first, *rest = text.split(" ")
        return self.words[first] + b"".join(map(self.spaced_words.__getitem__, rest))


def read_tokens(ranks: bytes) -> dict[bytes, int]:
    """The id of each token of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def decode_chunks(tokens: dict[int, bytes], ids: bytes) -> Iterator[str]:
    """The text of packed ids, chunk by chunk.

    A character whose bytes lie in two chunks is held back until it is
    complete; bytes that form no character become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    numbers = np.frombuffer(ids, "<u4")
    for at in range(0, len(numbers), CHUNK):
        yield machine.decode(b"".join(map(tokens.__getitem__, numbers[at : at + CHUNK].tolist())))
    yield machine.decode(b"", final=True)


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, memory: int = MEMORY) -> Encoder:
    """One encoder per Python worker, shared by its tasks."""
    return Encoder(ranks, memory)


@lru_cache(maxsize=1)
def _tokens(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_tokens(ranks).items()}


def encode(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "ids", memory: int = MEMORY) -> DataFrame:
    """Add the token ids of each text as packed little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens (an empty value). Rows are handled alone;
    a column named ``into`` is replaced. ``memory`` is how many words, and pairs of
    tokens, a Python worker remembers; fewer take less memory and more time.
    """

    docs = docs.drop(into).withColumn(text, F.col(text).cast("string"))
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, memory)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = [encoder.encode(t.as_py() or "") for t in rows.column(text)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], [*rows.schema.names, into])

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, ranks: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; null ids give an empty text."""

    def run(values: pd.Series) -> pd.Series:
        tokens = _tokens(ranks)
        return values.map(lambda x: "".join(decode_chunks(tokens, x or b"")))

    return docs.withColumn(into, F.pandas_udf(run, "string")(F.coalesce(F.col(ids), F.lit(b""))))


def roundtrip(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``ids`` and the text ``decoded`` from them, in one pass through Python.

    Rows go back to Spark in groups of ``ROWS_AT_ONCE``, so a worker never holds the
    results of a whole partition. Columns named ``ids`` or ``decoded`` are replaced.
    """
    docs = docs.drop("ids", "decoded").withColumn(text, F.col(text).cast("string"))
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = _encoder(ranks), _tokens(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = [encoder.encode(t or "") for t in rows.column(text).to_pylist()]
                decoded = ["".join(decode_chunks(tokens, x)) for x in ids]
                columns = [*rows.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "ids", "decoded"])

    return docs.mapInArrow(run, schema)

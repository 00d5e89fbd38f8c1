"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers encode the same bytes, so a token is known by the byte at which it ends.
Everything after the encoding is a chain of Arrow operations over a batch of documents:
token lists are flattened, cumulative sums of token lengths give each token's end within
the whole batch (which also tells the documents apart), and a hash join on these ends
puts the two sequences on one line. Every distinct end closes exactly one pair of
overlapping tokens; an end on both sides closes a group that covers the same bytes.
Pairs are counted per batch, and Spark adds up the counts of all batches.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.byte_pairs import PIECES
from shopflow.llm.components import saved

#: Bytes of text that a task aligns at a time (one longer text is aligned alone).
BYTES_AT_ONCE = 1 << 19
#: Token pairs whose counts are sent to the tasks at a time, 17 bytes each.
PAIRS_AT_ONCE = 1_000_000
#: White space characters in a row that the fast encoder of the first vocabulary may not take.
LONG_BLANK = 100_000
_long_blank = re.compile(rf"\s{{{LONG_BLANK}}}").search
#: A pair is one number: the first id times this, plus the second.
PAIR_BASE = 1 << 32
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


class Vocabulary:
    """Bytes, byte lengths and decimal ids of a tokenizer's entries, as Arrow arrays by id."""

    def __init__(self, entries: list[bytes]):
        self.entries = pa.array(entries, pa.binary())
        self.lengths = pc.binary_length(self.entries).cast(pa.int64())
        self.names = pa.array(map(str, range(len(entries))), pa.string())

    def joined(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each token list."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.entries.take(ids.values)), b"")


def _byte_characters() -> dict[str, int]:
    """The byte for which each character stands in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the rest is numbered from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    """A piece in UTF-8 with U+2581 read as a space; ``<0xHH>`` is one byte."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """A byte-level tokenizer (A) and a sentence-piece model (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.byte_level = byte_level
        model = json.loads(byte_level)
        # Strings of added tokens are ordinary text here, so no text ever gives one.
        special = {token["id"]: token["content"].encode() for token in model["added_tokens"]}
        byte_of = _byte_characters()
        ranks = {bytes(map(byte_of.__getitem__, t)): id for t, id in model["model"]["vocab"].items() if id not in special}
        # Ids follow the order of merges, so they serve as ranks.
        self.first = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        entries = special | {id: token for token, id in ranks.items()}
        self.a = Vocabulary([entries.get(id, b"") for id in range(max(entries) + 1)])
        self.b = Vocabulary([_piece_bytes(self.second.id_to_piece(k)) for k in range(self.second.get_piece_size())])

    @cached_property
    def patient(self) -> tokenizers.Tokenizer:
        """A slower encoder of the first vocabulary that takes white space of any length."""
        tokenizer = tokenizers.Tokenizer.from_str(self.byte_level)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode_first(self, text: str) -> list[int]:
        if len(text) > LONG_BLANK and _long_blank(text):
            return self.patient.encode(text, add_special_tokens=False).ids
        return self.first.encode_ordinary(text)

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids of each text by both; none where their bytes differ from a space and the text."""
        spaced = [" " + t for t in texts]
        a = pa.array([self._encode_first(t) for t in spaced], pa.list_(pa.int32()))
        b = pa.array(self.second.encode(texts, num_threads=1), pa.list_(pa.int32()))
        whole = pa.array([t.encode() for t in spaced], pa.binary())
        same = pc.and_(pc.equal(self.a.joined(a), whole), pc.equal(self.b.joined(b), whole))
        return _only(a, same), _only(b, same)

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Columns of ``ALIGNED`` for a batch of texts."""
        a, b = self.encode(texts)
        first, second = pc.list_flatten(a), pc.list_flatten(b)
        # The end of each token in the batch: equal for A and B where both end at one byte of one text.
        ends = [pc.cumulative_sum(v.lengths.take(ids)) for v, ids in ((self.a, first), (self.b, second))]
        rows = pa.table({"end": ends[0], "a": first, "doc": pc.list_parent_indices(a)}).join(
            pa.table({"end": ends[1], "b": second}), "end", join_type="full outer", use_threads=False
        )
        rows = rows.sort_by("end").combine_chunks()
        ends_a, ends_b = pc.is_valid(rows["a"]), pc.is_valid(rows["b"])
        both = pc.and_(ends_a, ends_b)
        # A token that goes on covers this end too: it is the next one that ends.
        doc, token_a, token_b = (pc.fill_null_backward(rows[c]) for c in ("doc", "a", "b"))
        groups_of = _counts(doc.filter(both), len(texts))

        def group_texts(names: pa.Array, ends_here: pa.ChunkedArray) -> pa.Array:
            last = pc.cumulative_sum(ends_here.cast(pa.int32())).filter(both)
            return pc.binary_join(pa.ListArray.from_arrays(_offsets(last), names), ",")

        groups = pc.binary_join_element_wise(
            group_texts(self.a.names.take(first), ends_a), group_texts(self.b.names.take(second), ends_b), "|"
        )
        pair = pc.add(pc.multiply(token_a.cast(pa.int64()), PAIR_BASE), token_b.cast(pa.int64()))
        linked = _counted(pa.table({"doc": doc, "pair": pair}), ["doc", "pair"]).sort_by("doc").combine_chunks()
        pairs_of = _offsets(np.cumsum(_counts(linked["doc"], len(texts))))
        return [
            pc.list_value_length(a).cast(pa.int64()),
            pc.list_value_length(b).cast(pa.int64()),
            pa.array(groups_of),
            pa.array(_counts(doc, len(texts))),
            pc.binary_join(pa.ListArray.from_arrays(_offsets(np.cumsum(groups_of)), groups), ";"),
            pa.ListArray.from_arrays(pairs_of, _flat(linked["pair"])),
            pa.ListArray.from_arrays(pairs_of, _flat(linked["count_all"])),
        ]


def _flat(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _offsets(last: np.ndarray | pa.ChunkedArray) -> pa.Array:
    """List offsets from the place after each list's last element."""
    return pa.array(np.concatenate([[0], np.asarray(last)]), pa.int32())


def _counts(rows: pa.ChunkedArray, n: int) -> np.ndarray:
    return np.bincount(np.asarray(rows).astype(np.int64), minlength=n).astype(np.int64)


def _only(lists: pa.ListArray, kept: pa.BooleanArray) -> pa.ListArray:
    """The lists with the others emptied."""
    values = pc.list_flatten(lists).filter(kept.take(pc.list_parent_indices(lists)))
    sizes = pc.multiply(pc.list_value_length(lists), kept.cast(pa.int32()))
    return pa.ListArray.from_arrays(_offsets(pc.cumulative_sum(sizes)), values)


def _counted(table: pa.Table, keys: list[str]) -> pa.Table:
    return pa.TableGroupBy(table, keys, use_threads=False).aggregate([([], "count_all")])


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner per Python worker, shared by its tasks."""
    return Aligner(byte_level, pieces)


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of a folder (default: ``TOKENIZER_DIR``).

    They are read once on the driver; a vocabulary has a fixed size of 1 to 2 MB.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as text:
        byte_level = text.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return byte_level, model.read()


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts of about ``BYTES_AT_ONCE``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield at, end - at
        at = end


def align(docs: DataFrame, vocabularies: tuple[str, bytes], id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both encodings of every text; returns ``id`` and the columns of ``ALIGNED``.

    ``groups`` lists the token groups that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``;
    ``pairs`` the distinct overlapping tokens, each as ``a * PAIR_BASE + b``, and ``times``
    how often each pair overlaps. A space is put before each text, as the second tokenizer
    does. Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros
    and empty values. Rows are handled alone, so repeated rows and ids stay as they are.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*vocabularies)
        for batch in batches:
            for at, size in _slices(batch.column("text")):
                part = batch.slice(at, size)
                columns = aligner.align([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names)

    schema = f"id {rows.schema['id'].dataType.simpleString()}, {ALIGNED}"
    names = [field.split()[0] for field in schema.split(", ")]
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per pair of tokens, ``count``: how many rows hold it linked, and ``best``.

    ``best`` tells whether no other partner of the first token has a higher count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counted(pa.table({"pair": pc.list_flatten(batch.column(0))}), ["pair"])
            yield from counts.select(["pair", "count_all"]).rename_columns(["pair", "count"]).to_batches()

    counts = aligned.select("pairs").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    # A token has no more partners than the other vocabulary has entries.
    partners = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("count") == F.max("count").over(partners))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add to saved rows of ``align`` how common their links are; drops ``pairs`` and ``times``.

    ``n_best`` counts the links whose partner is the first token's most common one, and
    ``count_sum`` adds up the counts of all links. The counts go to the tasks in parts
    of about ``PAIRS_AT_ONCE``, one part after another, however many pairs there are.
    """
    counts = saved(pair_counts(aligned), "pairs")
    parts = -(-counts.count() // PAIRS_AT_ONCE)
    rated = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        rated = _add_counts(rated if part == 0 else saved(rated, "rated"), counts.filter(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part))
    return rated.drop("pairs", "times")


def _add_counts(rated: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a bounded part of the counts to the sums of each row."""
    known = counts.select("pair", "count", "best").toPandas().sort_values("pair")
    if known.empty:
        return rated
    pair, count, best = (known[c].to_numpy() for c in known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times")
            linked, often = pc.list_flatten(pairs).to_numpy(), pc.list_flatten(times).to_numpy()
            at = np.minimum(np.searchsorted(pair, linked), len(pair) - 1)
            often = np.where(pair[at] == linked, often, 0)
            ends = np.cumsum(pc.list_value_length(pairs).to_numpy())
            for name, values in (("n_best", often * best[at]), ("count_sum", often * count[at])):
                sums = np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])]
                total = pc.add(batch.column(name), pa.array(np.diff(sums)))
                batch = batch.set_column(batch.schema.get_field_index(name), name, total)
            yield batch

    return rated.mapInArrow(run, rated.schema)

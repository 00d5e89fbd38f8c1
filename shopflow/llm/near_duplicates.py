"""Near-duplicate texts: a Jaccard join on word n-grams with MinHash banding.

1. Texts with the same n-gram set form a class; one line per class goes on.
2. Each class gets MinHash values, folded into bands. ``band_plan`` chooses how
   many, so that a pair at the threshold shares a band with the wanted recall.
3. Classes that share a band hash meet in a bucket. Buckets with the same members
   are merged. Only classes in a shared bucket bring their full n-gram sets.
4. A bucket is verified in cells of bounded size on the full sets. A cell returns,
   per class, how many documents it links to and one edge towards its group, never
   the pairs themselves. A pair that meets in several buckets counts in one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import components, saved
from shopflow.llm.shingles import WordHashes, mix, shingle_set

#: Pairs with at least this Jaccard similarity are linked.
SIMILARITY = 0.8
#: Share of the pairs at exactly the threshold that must meet in a bucket.
RECALL = 0.9999
#: Most MinHash values per text.
MAX_HASHES = 128
#: Most classes on either side of a cell.
CELL = 512
#: N-grams on either side of a cell, on average; 8 bytes each.
CELL_GRAMS = 500_000
#: N-grams hashed at a time.
BLOCK = 4096


def band_plan(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the longest bands that reach the recall with so many hashes."""
    plan = None
    for rows in range(1, hashes + 1):
        miss = 1 - similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(miss)) if miss > 0 else 1
        if bands * rows <= hashes:
            plan = (bands, rows)
    if plan is None:
        raise ValueError("the recall needs more MinHash values than allowed")
    return plan


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per band of the MinHash values of a non-empty set."""
    factors = np.random.default_rng(20).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), BLOCK):
        np.minimum(lowest, (factors[:, None] * grams[None, at : at + BLOCK]).min(axis=1), out=lowest)
    lowest = lowest.reshape(bands, rows)
    folded = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        folded = mix(folded, lowest[:, k])
    return folded


def _set_key(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def _signatures(bands: int, rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            keys, found, sizes = [], [], []
            for text in batch["text"]:
                grams = shingle_set(text, known)
                sizes.append(len(grams))
                keys.append(_set_key(grams) if len(grams) else None)
                found.append(band_hashes(grams, bands, rows).view(np.int64).tobytes() if len(grams) else None)
            yield pd.DataFrame({"id": batch["id"], "key": keys, "bands": found, "size": sizes})

    return run


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = [np.frombuffer(x, np.int64) for x in batch["bands"]]
        counts = [len(x) for x in values]
        buckets = np.concatenate(values) if values else np.empty(0, np.int64)
        yield pd.DataFrame({"bucket": buckets, "key": batch["key"].repeat(counts), "size": batch["size"].repeat(counts)})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Full n-gram sets; rows that share the id but not the text of a class are left out."""
    known = WordHashes()
    for batch in batches:
        grams = [shingle_set(text, known) for text in batch["text"]]
        same = [len(g) > 0 and _set_key(g) == key for g, key in zip(grams, batch["key"], strict=True)]
        out = batch.drop(columns="text").assign(grams=[g.tobytes() for g in grams])
        yield out[np.array(same, bool)]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node of its component under the links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            break
    return root


def _shared(n: int, owner: np.ndarray, item: np.ndarray) -> np.ndarray:
    """How many items each two of n owners have in common, from distinct (owner, item) rows.

    Items with many owners are counted by matrix products, the others pair by pair.
    """
    shared = np.zeros(n * n)
    _, item, owners = np.unique(item, return_inverse=True, return_counts=True)
    common = owners * 8 >= n
    common[owners < 2] = False
    column, mine = np.cumsum(common) - 1, common[item]
    columns, rows = column[item[mine]], owner[mine]
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    for at in range(0, int(common.sum()), BLOCK):
        low, high = np.searchsorted(columns, [at, at + BLOCK])
        has = np.zeros((n, columns[high - 1] - at + 1), np.float32)
        has[rows[low:high], columns[low:high] - at] = 1
        shared += (has @ has.T).ravel()
    few = ~common[item] & (owners[item] > 1)
    order = np.argsort(item[few], kind="stable")
    item, owner = item[few][order], owner[few][order]
    first = np.arange(len(item))
    step = 0
    while len(first):
        # The next owner of the same item, then the one after it, and so on.
        step += 1
        first = first[first + step < len(item)]
        first = first[item[first] == item[first + step]]
        i, j = owner[first], owner[first + step]
        shared += np.bincount(np.concatenate([i * n + j, j * n + i]), minlength=n * n)
    return shared.reshape(n, n)


def _verify(similarity: float):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("key").reset_index(drop=True)
        n, here = len(cell), cell["bucket"].iloc[0]
        sets = [np.frombuffer(x, np.uint64) for x in cell["grams"]]
        sizes = np.array([len(x) for x in sets])
        shared = _shared(n, np.repeat(np.arange(n), sizes), np.concatenate(sets))
        linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
        np.fill_diagonal(linked, False)
        if cell["lo"].iloc[0] != cell["hi"].iloc[0]:
            side = cell["side"].to_numpy()
            linked &= side[:, None] != side
        root = _roots(n, *np.nonzero(np.triu(linked)))
        # A pair counts in the smallest of the buckets that it shares.
        places = [np.asarray(x) for x in cell["buckets"]]
        owner, place = np.repeat(np.arange(n), [len(x) for x in places]), np.concatenate(places)
        linked &= _shared(n, owner[place < here], place[place < here]) == 0
        links = linked @ cell["copies"].to_numpy()
        out = pd.DataFrame({"key": cell["key"], "root": cell["key"].to_numpy()[root], "links": links})
        return out[(links > 0) | (root != np.arange(n))]

    return run


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose word 5-gram sets have at least
    the given Jaccard similarity; documents joined by links, directly or through
    others, share a ``class_id``, the smallest id among them. Texts without words
    (null, empty, blank) link to nothing and are their own class. Repeated rows
    count as documents. Other columns of ``docs`` are not read.
    """
    bands, rows = band_plan(similarity, recall)
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = saved(texts.mapInPandas(_signatures(bands, rows), f"id {id_type}, key binary, bands binary, size long"), "signatures")
    classes = signed.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min("bands").alias("bands"), F.min("size").alias("size")
    )
    members = classes.select("key", "bands", "size").mapInPandas(_unpack, "bucket long, key binary, size long")
    member = F.xxhash64("key")
    shared = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("size").alias("grams"), F.bit_xor(member).alias("x"), F.bit_xor(F.xxhash64(member)).alias("y"))
        .filter("n > 1")
    )
    merged = shared.groupBy("n", "grams", "x", "y").agg(F.min("bucket").alias("bucket"))
    placed = saved(
        members.join(merged, "bucket").groupBy("key").agg(
            F.collect_list(F.struct("bucket", "n", "grams")).alias("places")  # one per band at most
        ),
        "placed",
    )
    full = (
        texts.join(
            classes.select("key", "id", "copies").join(placed, "key").withColumnRenamed("id", "class_doc"),
            F.col("id").eqNullSafe(F.col("class_doc")),
        )
        .select("text", "key", "copies", "places")
        .mapInPandas(_sets, "key binary, copies long, places array<struct<bucket:long,n:long,grams:long>>, grams binary")
    )
    chunks = F.ceil(F.greatest(F.col("place.n") / CELL, F.col("place.grams") / CELL_GRAMS)).cast("int")
    spread = (
        full.select("*", F.explode("places").alias("place"))
        .withColumn("side", F.pmod(F.xxhash64("key", "place.bucket"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select(
            "key",
            "copies",
            "grams",
            "side",
            F.col("place.bucket").alias("bucket"),
            F.col("places.bucket").alias("buckets"),
            F.least("side", "other").alias("lo"),
            F.greatest("side", "other").alias("hi"),
        )
    )
    found = saved(
        spread.groupBy("bucket", "lo", "hi").applyInPandas(_verify(similarity), "key binary, root binary, links long"),
        "links",
    )
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = components(found.select("key", "root")).select(F.col("u").alias("key"), F.col("v").alias("root"))
    ranked = classes.select("key", "id", "copies").join(groups, "key", "left").withColumn(
        "root", F.coalesce("root", "key")
    )
    first = ranked.groupBy("root").agg(F.min("id").alias("class_id"))
    labelled = ranked.join(first, "root").join(links, "key", "left")
    return signed.select("id", "key").join(labelled.drop("id", "root"), "key", "left").select(
        F.col("id").alias(id),
        F.coalesce("class_id", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate class: one with the smallest id, a null id only if there is no other.

    Texts without words are their own class, so their rows all stay.
    """
    ids = docs.groupBy(F.col(id).alias("id")).agg(F.count("*").alias("n"))
    if ids.filter("id is null or n > 1").isEmpty():
        found = near_duplicates(docs, id, text)
        extra = found.filter(F.col("class_id") != F.col(id)).select(F.col(id).alias("_extra"))
        return docs.join(extra, docs[id] == extra["_extra"], "left_anti")
    # Ids don't tell these rows apart. Their numbers do, once they are written down.
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    named = near_duplicates(rows, "_row", text).join(rows.select("_row", F.col(id).alias("_id")), "_row")
    least = F.min(F.struct(F.col("_id").isNull().alias("missing"), "_id", "_row"))
    first = named.groupBy("class_id").agg(least.alias("least")).select(F.col("least._row").alias("_row"))
    return rows.join(first, "_row", "left_semi").drop("_row")

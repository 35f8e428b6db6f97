"""SimHash near-duplicate groups through deletion-variant signatures.

A document's fingerprint holds, bit by bit, the majority vote of its shingle
hashes. Two fingerprints within ``max_distance`` bits are found without
comparing all pairs: cut into ``max_distance // 2 + 1`` segments, they must
agree in one segment but for a single bit at most. Each segment is therefore
indexed once for every bit position with that bit left out, and fingerprints
that meet under one such key are candidates. Every candidate's full distance
is verified.

Only distinct fingerprints enter the index, so exact copies cost nothing. A
key's fingerprints are compared as arrays inside a task and leave it as a
spanning forest, never as pairs. Keys with more fingerprints than a block are
dealt out again as pairs of blocks, so memory stays bounded and no pair is
missed.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.graph import component_links
from hirelens.plans.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

SEED = 42
#: Most fingerprints of one key that are compared at once.
BLOCK = 2048
_CHUNK = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """Majority bits of the XXH64 hashes of all ``width``-word shingles (A-Z lower-cased); 0 without words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    n = max(len(words) - width + 1, 1)
    stops = stops[min(width, len(words)) - 1:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _CHUNK):
        hashes = [digest(joined[i:j], SEED) for i, j in zip(starts[at:min(at + _CHUNK, n)].tolist(), stops[at:at + _CHUNK].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: str = "text", width: int = 4):
    """Fingerprint of a text column as a signed 64-bit number; null texts have no words."""

    def of(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(t or b"", width) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return F.arrow_udf(of, "long")(F.col(text))


def variant_keys(column: str, max_distance: int):
    """One key for every bit of the fingerprint: the bit's segment with that bit left out."""
    segments = max_distance // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.xxhash64(F.lit(bit), F.col(column).bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of a[i] and b[i]; a label is the smallest position of its group."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while not np.array_equal(labels, up := labels[labels]):
            labels[:] = up


def forest(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal, sorted ``keys``: each fingerprint with the first of its group."""
    labels = np.arange(len(keys))
    alive = labels[:-1]
    held_a, held_b, held, step = [], [], 0, 1
    while len(alive):
        alive = alive[alive + step < len(keys)]
        alive = alive[keys[alive] == keys[alive + step]]
        close = alive[np.bitwise_count(prints[alive] ^ prints[alive + step]) <= max_distance]
        if len(close):
            held_a.append(close)
            held_b.append(close + step)
            held += len(close)
        if held > 1 << 18:
            _merge(labels, np.concatenate(held_a), np.concatenate(held_b))
            held_a, held_b, held = [], [], 0
        step += 1
    if held:
        _merge(labels, np.concatenate(held_a), np.concatenate(held_b))
    linked = np.flatnonzero(labels != np.arange(len(keys)))
    return prints[linked], prints[labels[linked]]


def _links(src, dst=None, key=None, part=None) -> pa.RecordBatch:
    n = len(src)
    whole = lambda value: pa.nulls(n, pa.int64()) if value is None else pa.array(np.full(n, value, np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array(src.view(np.int64)), whole(None) if dst is None else pa.array(dst.view(np.int64)), whole(key), whole(part)],
        ["src", "dst", "key", "part"])


def _compare(batches, max_distance: int, block: int):
    """Links among fingerprints of equal key, from rows ``key, print`` sorted by key.

    A key whose rows outgrow a block is not compared here: its rows leave in
    numbered parts, as ``src, key, part`` without ``dst``.
    """
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    long_key, part = None, 0
    for batch in batches:
        keys = np.concatenate((keys, batch.column(0).to_numpy()))
        prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
        if long_key is not None and (rest := np.searchsorted(keys != long_key, True)):
            yield _links(prints[:rest], key=long_key, part=part)
            keys, prints, part = keys[rest:], prints[rest:], part + 1
        if not len(keys):
            continue
        long_key = None
        last = np.searchsorted(keys, keys[-1])
        if last:
            yield _links(*forest(keys[:last], prints[:last], max_distance))
            keys, prints = keys[last:], prints[last:]
        if len(keys) > block:
            yield _links(prints, key=keys[0], part=0)
            long_key, part, keys, prints = keys[0], 1, keys[:0], prints[:0]
    if len(keys):
        yield _links(*forest(keys, prints, max_distance))


def _compared(index: DataFrame, max_distance: int, block: int) -> DataFrame:
    return (index.repartition("key").sortWithinPartitions("key")
                 .mapInArrow(lambda batches: _compare(batches, max_distance, block), "src long, dst long, key long, part long"))


def near_links(prints: DataFrame, max_distance: int, block: int = BLOCK) -> DataFrame:
    """``prints(print)``, distinct -> ``src, dst`` links that connect all fingerprints within ``max_distance`` bits."""
    index = prints.select(F.explode(variant_keys("print", max_distance)).alias("key"), "print")
    found = materialize(_compared(index, max_distance, block), "simhash-links")
    links = found.where(F.col("dst").isNotNull()).select("src", "dst")
    long = found.where(F.col("dst").isNull())
    if long.isEmpty():
        return links
    # Every pair of a long key's parts becomes a key of its own.
    parts = long.groupBy(F.col("key").alias("long_key")).agg((F.max("part") + 1).alias("parts"))
    dealt = (long.join(parts, F.col("key") == F.col("long_key"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                 .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key"),
                         F.col("src").alias("print")))
    return links.unionByName(_compared(dealt, max_distance, 1 << 62).select("src", "dst"))


def group_documents(docs: DataFrame, width: int = 4, max_distance: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, text_key, print, group, component_id`` for every document.

    ``component_id`` is the smallest id that can be reached through links of at
    most ``max_distance`` bits. Texts without words have fingerprint zero and
    link like any other; a null id is never the smallest unless its group has
    no other. Repeated rows keep their rows.
    """
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"),
                                   fingerprint_column(text, width).alias("print")), "simhash")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = component_links(near_links(prints.select("print"), max_distance))
    placed = prints.join(linked, F.col("print") == F.col("node"), "left").withColumn("group", F.coalesce("component", "print"))
    smallest = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    groups = placed.join(smallest, "group").select(F.col("print").alias("known"), "group", "component_id")
    return rows.join(groups, F.col("print") == F.col("known")).drop("known")


def drop_near_duplicates(docs: DataFrame, width: int = 4, max_distance: int = 4, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, null last."""
    groups = group_documents(docs, width, max_distance, doc_id, text)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("_first"))
    return (docs.withColumn("_text_key", F.xxhash64(F.col(text)))
                .join(first.select("_first"), F.col(doc_id).eqNullSafe(F.col("_first.doc_id"))
                      & (F.col("_text_key") == F.col("_first.text_key")))
                .dropDuplicates([doc_id, "_text_key"]).select(*docs.columns))

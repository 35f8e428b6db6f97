"""Benchmark decontamination with suffix arrays over the training texts.

The training documents of each Arrow batch form a shard. The shard's suffixes
(a document's words from any word on) are sorted by their first words, and
every window of a benchmark text is looked up in that order by binary search,
which yields all places where it occurs. Only places where the word before
differs begin a match; from there it is followed to its end, the longest
verbatim match. So repeated words cost one row a match, not one a window. A suffix is left out of the
array only if its first words cannot start any window, because two of them
never stand side by side in the benchmark.

The benchmark is held in memory one bounded block at a time; a larger one
takes more passes over the documents.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.plans.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

MATCH = "array<struct<item_id:string,item_word:int,word:int,n_words:int>>"
#: Words in one shard's suffix array, about.
SHARD_WORDS = 1 << 20
#: Matches followed to their end at once.
MATCHES_AT_ONCE = 1 << 18
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


@dataclass
class Windows:
    """Distinct windows of a block of benchmark items, sorted for lookup."""

    vocabulary: dict  # word -> number from 1
    pairs: np.ndarray  # sorted codes of words that stand side by side inside a window
    width: int
    by_length: dict  # words in a window -> (windows as rows of word numbers, item number, word in the item)
    item_ids: list
    body: np.ndarray  # the word numbers of all items, with a 0 behind each
    begins: np.ndarray  # where each item begins there

    @classmethod
    def of(cls, items: list, width: int) -> "Windows":
        vocabulary, pairs, found, bodies = {}, set(), {}, []
        for number, (_, text) in enumerate(items):
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain_words((text or "").encode())]
            pairs.update(zip(ids, ids[1:]))
            bodies.append([*ids, 0])
            n = min(width, len(ids))
            for at in range(len(ids) - n + 1 if n else 0):
                found.setdefault(n, []).append((tuple(ids[at:at + n]), number, at))
        by_length = {n: (np.array([f[0] for f in rows], np.int64), np.array([f[1] for f in rows]), np.array([f[2] for f in rows]))
                     for n, rows in found.items()}
        codes = np.sort(np.array([a << 32 | b for a, b in pairs], np.int64))
        begins = np.cumsum([0, *map(len, bodies)])
        return cls(vocabulary, codes, width, by_length, [i for i, _ in items],
                   np.fromiter((w for body in bodies for w in body), np.int64, begins[-1]), begins)


def _in_sorted(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    at = np.searchsorted(among, values)
    at[at == len(among)] = 0
    return among[at] == values if len(among) else np.zeros(len(values), bool)


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _suffix_array(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes that can begin a window, in the order of their first words and then of
    the word before them, with all these words as keys."""
    width = windows.width
    padded = np.concatenate((words, np.zeros(width, np.int64)))
    linked = _in_sorted(padded[:-1] << 32 | padded[1:], windows.pairs)
    breaks = np.flatnonzero(~linked)
    run = breaks[np.searchsorted(breaks, np.arange(len(words)))] - np.arange(len(words)) + 1  # words linked from here on
    starts = (run >= width) & (words > 0)
    for n, (rows, _, _) in windows.by_length.items():
        if n < width:
            starts |= (run >= n) & np.isin(words, rows[:, 0])
    starts = np.flatnonzero(starts)
    if not len(starts):
        return starts, np.empty(0, f"S{4 * width + 4}")
    before = np.where(starts > 0, padded[starts - 1], 0)
    keys = _as_keys(np.column_stack([padded[starts[:, None] + np.arange(width)], before]))
    order = np.argsort(keys, kind="stable")
    return starts[order], keys[order]


def _match_lengths(left: np.ndarray, at: np.ndarray, right: np.ndarray, place: np.ndarray, step: int = 16) -> np.ndarray:
    """Equal words from ``at`` in ``left`` and ``place`` in ``right`` on; a 0 equals nothing."""
    left, right = (np.concatenate((x, np.zeros(step, np.int64))) for x in (left, right))
    lengths, going, ahead = np.zeros(len(at), np.int64), np.arange(len(at)), np.arange(step)
    while len(going):
        a, b = ((x + lengths)[going][:, None] + ahead for x in (at, place))
        equal = (left[a] == right[b]) & (left[a] > 0)
        whole = equal.all(axis=1)
        lengths[going] += np.where(whole, step, equal.argmin(axis=1))
        going = going[whole]
    return lengths


def search_shard(words: np.ndarray, windows: Windows) -> list[np.ndarray]:
    """Longest matches in ``words`` (0 for words outside the benchmark and between documents).

    Returns arrays of item number, word in the item, word in the shard and length.
    """
    starts, keys = _suffix_array(words, windows)
    found = [[np.empty(0, np.int64)] for _ in range(4)]
    for n, (rows, item, at) in windows.by_length.items():
        before = np.where(at > 0, windows.body[windows.begins[item] + at - 1], 0)
        sought = lambda value, last: _as_keys(np.column_stack([np.pad(rows, ((0, 0), (0, windows.width - n)), constant_values=value), last]))
        most = np.full(len(rows), (1 << 32) - 1)
        low, high = np.searchsorted(keys, sought(0, 0 * most), "left"), np.searchsorted(keys, sought(most[0], most), "right")
        # Places with the same word before them continue a match that began earlier; an item's first word begins one anywhere.
        same = [np.where(at > 0, np.searchsorted(keys, sought(0, before), side), low) for side in ("left", "right")]
        for first, last in ((low, same[0]), (same[1], high)):
            hits = last - first
            which = np.repeat(np.arange(len(rows)), hits)
            place = starts[np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(first, hits)]
            lengths = [_match_lengths(windows.body, windows.begins[item[w]] + at[w], words, p) for w, p in (
                (which[i:i + MATCHES_AT_ONCE], place[i:i + MATCHES_AT_ONCE]) for i in range(0, len(which), MATCHES_AT_ONCE))]
            for column, values in zip(found, (item[which], at[which], place, np.concatenate(lengths or [which]))):
                column.append(values)
    return [np.concatenate(column) for column in found]


def _search(texts: pa.Array, windows: Windows) -> pa.Array:
    counts, matches, shard, ends = [], [], [], []
    items = pa.array(windows.item_ids, pa.string())

    def close():
        words = np.concatenate(shard) if shard else np.empty(0, np.int64)
        item, at, place, n = search_shard(words, windows)
        order = np.lexsort((item, place))
        item, at, place, n = item[order], at[order], place[order], n[order]
        begins = np.concatenate(([0], ends)).astype(np.int64)
        listed = pa.StructArray.from_arrays(
            [items.take(pa.array(item)), *(pa.array(x, pa.int32()) for x in (at, place - begins[np.searchsorted(begins, place, "right") - 1], n))],
            ["item_id", "item_word", "word", "n_words"])
        matches.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(place, begins), pa.int32()), listed))
        shard.clear()
        ends.clear()

    number = windows.vocabulary.get
    for text in texts.cast(pa.binary()).to_pylist():
        words = plain_words(text or b"")
        counts.append(len(words))
        shard.append(np.array([number(w, 0) for w in words] + [0], np.int64))
        ends.append((ends[-1] if ends else 0) + len(words) + 1)
        if ends[-1] > SHARD_WORDS:
            close()
    close()
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.concat_arrays(matches)], ["n_words", "matches"])


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int):
    block, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "") + 8
        if size > block_bytes:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = 8 << 20,
                      item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``docs`` plus ``n_words`` and ``matches``, the longest verbatim matches with benchmark items.

    A match has at least ``width`` words, or all words of a shorter item.
    ``word`` and ``item_word`` are its places in both texts, from 0. Null texts
    have no words, and items without words match nothing. Repeated rows are all
    searched, and added columns replace input columns of the same name.
    """
    docs = docs.select([c for c in docs.columns if c not in ("n_words", "matches")])
    for number, block in enumerate(_blocks(benchmark, item_id, text, block_bytes)):
        windows = Windows.of(block, width)

        def search(texts: pa.Array) -> pa.Array:
            return _search(texts, windows)

        if number:
            docs = materialize(docs.withColumnRenamed("matches", "_earlier").drop("n_words"), "benchmark-pass")
        found = docs.withColumn("_found", F.arrow_udf(search, f"n_words long, matches {MATCH}")(F.col(text)))
        matches = F.concat("_earlier", "_found.matches") if number else F.col("_found.matches")
        docs = found.withColumns({"n_words": F.col("_found.n_words"), "matches": matches}).drop("_found", "_earlier")
    return docs


def words_hit(matches: str = "matches") -> Column:
    """Number of document words inside any match."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("a"), (m["word"] + m["n_words"]).alias("b"))))
    return F.aggregate(spans, start, lambda s, m: F.struct(
        F.greatest(s["end"], m["b"]).alias("end"),
        (s["hit"] + F.greatest(m["b"] - F.greatest(s["end"], m["a"]), F.lit(0))).alias("hit")), lambda s: s["hit"].cast("long"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the documents that hold any window of a benchmark item; all its columns stay as they are."""
    searched = benchmark_matches(docs.select("text", F.struct("*").alias("row")), benchmark, width)
    return searched.where(F.size("matches") == 0).select("row.*")

"""Removal of passages that repeat across documents, with an FM-index per shard.

A window is a fixed number of consecutive words. Every word covered by a window
that occurs anywhere else is repeated.

Windows that could be equal must meet in one shard without every document
visiting every shard. Each window therefore belongs to the smallest hash of
the short word groups inside it, its anchor, which depends on the window's
words alone. Neighbouring windows mostly share an anchor and travel together as
one passage. An anchor whose word group occurs once in the corpus holds no
repeated window and goes no further; equal passages are counted, not copied, so a text repeated a
million times is one passage.

The remaining passages are gathered by anchor into shards of bounded size. A
shard builds a compressed FM-index over its passages (wavelet matrix over the
Burrows-Wheeler transform) and streams the passages through it by backward
search, which reports the stretches made of windows found more than once.

A common phrase can anchor a different passage in every document. The passages
of such an anchor are cut again, by the few smallest hashes of each window
instead of the smallest one, then by more of them, and by the whole window in
the end. Equal windows still meet, and what meets nothing drops out each time.
"""

import sys
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm import fm_index
from hirelens.llm.fm_index import FMIndex, repeated_spans
from hirelens.plans.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package
cloudpickle.register_pickle_by_value(fm_index)

WINDOW = 35
#: Words hashed together to form anchors.
GROUP = 6
#: Most windows that travel in one passage.
PIECE = 32
#: Words in a shard's index, about.
SHARD_WORDS = 1 << 19
#: Most passages that share an anchor before they are cut again.
BLOCK = 1 << 14
#: Smallest hashes that make up the anchors of each further cut; 0 is the whole window.
FINER = (2, 4, 8, 0)

_MIX = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) ** 3 & (1 << 64) - 1 | 1 for i in range(64)], np.uint64)


def _sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= span:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (span - reach)], values[span - reach:])


def _group_hashes(hashes: np.ndarray, group: int) -> np.ndarray:
    groups = sum(hashes[i:len(hashes) - group + 1 + i] * _MIX[i] for i in range(group))
    groups = (groups ^ groups >> np.uint64(29)) * _MIX[-1]
    return groups ^ groups >> np.uint64(32)


def _heads(anchors: np.ndarray) -> np.ndarray:
    """First windows of the passages: where the anchor changes, and after every ``PIECE`` windows."""
    place = np.arange(len(anchors))
    new = np.concatenate(([True], anchors[1:] != anchors[:-1]))
    return np.flatnonzero((place - np.maximum.accumulate(np.where(new, place, 0))) % PIECE == 0)


def _chained(columns) -> np.ndarray:
    """One hash for each row of several columns, in their order."""
    key = np.uint64(0)
    for column in columns:
        key = (key ^ column) * _MIX[1]
        key ^= key >> np.uint64(31)
    return key


def finer_passages(words: list, window: int, few: int, group: int = GROUP) -> tuple[np.ndarray, ...]:
    """Like ``anchored_passages``, with anchors made of the ``few`` smallest hashes in each window, or of all its words for 0."""
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    whole = anchors = _chained(hashes[i:len(words) - window + 1 + i] for i in range(window))
    if few:
        group = min(group, window)
        inside = np.lib.stride_tricks.sliding_window_view(_group_hashes(hashes, group), window - group + 1)
        anchors = _chained(np.sort(inside, axis=1)[:, :few].T)
    heads = _heads(anchors)
    ends = np.append(heads[1:], len(anchors))
    times = np.array([1 + (len(np.unique(whole[i:j])) < j - i) for i, j in zip(heads.tolist(), ends.tolist())])
    return anchors[heads], times, heads, ends + window - 1


def anchored_passages(words: list, window: int, group: int = GROUP) -> tuple[np.ndarray, ...]:
    """Anchor, its count in the passage (2 for more), first word and end of each passage.

    Together the passages hold every window of the text once.
    """
    n = len(words)
    if n < window:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    group = min(group, window)
    hashes = np.fromiter(map(crc32, words), np.uint64, n)
    groups = _group_hashes(hashes, group)
    anchors = _sliding_min(groups, window - group + 1)
    heads = _heads(anchors)
    ends = np.append(heads[1:], len(anchors)) + window - 1
    times = np.ones(len(heads), np.int64)
    if len(np.unique(groups)) < len(groups):  # only then can a window occur twice in one passage
        for i, (anchor, start, end) in enumerate(zip(anchors[heads], heads.tolist(), ends.tolist())):
            times[i] = min(np.count_nonzero(groups[start:end - group + 1] == anchor), 2)
    return anchors[heads], times, heads, ends


def _bounds(words: list) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions of the words in their join by single spaces."""
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    return np.concatenate(([0], stops[:-1] + 1)), stops


def _passages_column(text: str, window: int) -> Column:
    """``array<struct<anchor, times, content, start, stop>>``; ``content`` is the hash of the passage's words."""
    fields = ["anchor", "times", "content", "start", "stop"]

    def cut(texts: pa.Array) -> pa.Array:
        import xxhash

        anchors, counts, contents, starts, stops, offsets = [], [], [], [], [], [0]
        for body in texts.cast(pa.binary()).to_pylist():
            words = (body or b"").split()
            anchor, times, start, stop = anchored_passages(words, window)
            if len(anchor):
                joined, (first, last) = b" ".join(words), _bounds(words)
                contents += [xxhash.xxh64_intdigest(joined[i:j]) for i, j in zip(first[start].tolist(), last[stop - 1].tolist())]
                anchors.append(anchor)
                counts.append(times)
                starts.append(start)
                stops.append(stop)
            offsets.append(len(contents))
        flat = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.empty(0, kind)
        values = [flat(anchors, np.uint64).view(np.int64), flat(counts, np.int32), np.array(contents, np.uint64).view(np.int64),
                  flat(starts, np.int32), flat(stops, np.int32)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(list(map(pa.array, values)), fields))

    return F.arrow_udf(cut, "array<struct<anchor:long,times:int,content:long,start:int,stop:int>>")(F.col(text))


def _slices_column(text: str, places: str) -> Column:
    """The words of each place, joined by single spaces."""

    def take(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for body, here in zip(texts.cast(pa.binary()).to_pylist(), places.to_pylist()):
            words = (body or b"").split()
            joined, (first, last) = b" ".join(words), _bounds(words)
            out.append([joined[first[p["start"]]:last[p["stop"] - 1]].decode() for p in here])
        return pa.array(out, pa.list_(pa.string()))

    return F.arrow_udf(take, "array<string>")(F.col(text), F.col(places))


def _finer_column(passage: str, window: int, few: int) -> Column:
    """The passages of ``finer_passages`` with their words; ``at`` is the first word."""

    def cut(passages: pa.Array) -> pa.Array:
        import xxhash

        out = []
        for body in passages.cast(pa.binary()).to_pylist():
            words = body.split(b" ")
            anchor, times, start, stop = finer_passages(words, window, few)
            parts = [b" ".join(words[i:j]) for i, j in zip(start.tolist(), stop.tolist())]
            contents = np.array([xxhash.xxh64_intdigest(p) for p in parts], np.uint64).view(np.int64)
            out.append([{"anchor": a, "times": t, "content": c, "at": i, "passage": p.decode()} for a, t, c, i, p in zip(
                anchor.view(np.int64).tolist(), times.tolist(), contents.tolist(), start.tolist(), parts)])
        return pa.array(out, pa.list_(pa.struct([("anchor", pa.int64()), ("times", pa.int32()), ("content", pa.int64()),
                                                 ("at", pa.int32()), ("passage", pa.string())])))

    return F.arrow_udf(cut, "array<struct<anchor:long,times:int,content:long,at:int,passage:string>>")(F.col(passage))


def _shard_spans(rows: list, window: int):
    """Repeated stretches of a shard's passages, given as rows of ``anchor, content, copies, passage``."""
    number, text, begins, ends = {}, [np.zeros(1, np.int64)], [], []
    length = 1
    for _, _, copies, passage in rows:
        ids = np.array([number.setdefault(w, len(number) + 1) for w in passage.split(b" ")] + [0], np.int64)
        begins.append(length)
        ends.append(length + len(ids) - 1)
        text += [ids] * min(copies, 2)
        length += len(ids) * min(copies, 2)
    text, begins = np.concatenate(text), np.array(begins)
    which, start, stop = repeated_spans(FMIndex(text, window), text, begins, np.array(ends), np.full(len(rows), 2), window)
    return ([rows[i][0] for i in which.tolist()], [rows[i][1] for i in which.tolist()],
            start - begins[which] if len(which) else start, stop - begins[which] if len(which) else stop)


def _search_shards(batches, window: int, shard_words: int):
    """Streams rows sorted by anchor through one FM-index after another."""
    rows, size, last = [], 0, (None, None)

    def report():
        anchor, content, start, stop = _shard_spans(rows, window)
        return pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(content, pa.int64()),
                                           pa.array(start, pa.int32()), pa.array(stop, pa.int32())],
                                          ["anchor", "content", "start", "stop"])

    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(3)] + [batch.column(3).cast(pa.binary()).to_pylist()]
        for anchor, content, copies, passage in zip(*columns):
            if anchor != last[0] and size > shard_words:
                yield report()
                rows, size = [], 0
            if (anchor, content) != last:  # a repeated row brings its passages again
                last = (anchor, content)
                rows.append((anchor, content, copies, passage))
                size += len(passage) // 5
    if rows:
        yield report()


def _search(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """``anchor, content, start, stop`` of the repeated stretches in ``passages(anchor, content, copies, passage)``."""
    return (passages.select("anchor", "content", "copies", "passage")
                    .repartition("anchor").sortWithinPartitions("anchor", "content")
                    .mapInArrow(lambda batches: _search_shards(batches, window, shard_words),
                                "anchor long, content long, start int, stop int"))


def _crowded(passages: DataFrame, block: int) -> DataFrame:
    """Anchors of more than ``block`` passages."""
    return materialize(passages.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block).select("anchor"),
                       "crowded-anchors")


def _search_crowded(passages: DataFrame, window: int, block: int, shard_words: int) -> DataFrame:
    """``_search`` for distinct passages whose anchors have too many of them for one index."""
    rest = passages.select(F.struct("anchor", "content").alias("home"), F.lit(0).alias("at"), "copies", "passage")
    found = []
    for few in FINER:
        parts = rest.select("home", F.col("at").alias("before"), "copies", F.explode(_finer_column("passage", window, few)).alias("p"))
        parts = materialize(parts.select("home", (F.col("before") + F.col("p.at")).alias("at"), "copies", "p.times",
                                         "p.anchor", "p.content", "p.passage"), "finer-passages")
        shared = parts.groupBy("anchor").agg(F.sum(F.col("copies") * F.col("times")).alias("n")).where("n > 1").select("anchor")
        parts = parts.join(shared, "anchor", "left_semi")
        distinct = materialize(parts.groupBy("anchor", "content").agg(
            F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies"), F.min("passage").alias("passage")), "finer-words")
        crowded = _crowded(distinct, block) if few else None  # few passages can share a whole window
        more = few and not crowded.isEmpty()
        spans = _search(distinct.join(crowded, "anchor", "left_anti") if more else distinct, window, shard_words)
        found.append(parts.join(spans, ["anchor", "content"]).select(
            "home.anchor", "home.content", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("stop")).alias("stop")))
        if not more:
            break
        rest = parts.join(crowded, "anchor", "left_semi")
    return reduce(DataFrame.unionByName, found)


def repeated_places(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text",
                    block: int = BLOCK, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``row, spans``: the repeated word stretches of every document that has any, by the row's hash."""
    row = F.xxhash64(doc_id, text)
    places = docs.select(row.alias("row"), F.explode(_passages_column(text, window)).alias("p")).select("row", "p.*")
    places = materialize(places, "passages")
    shared = places.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    places = materialize(places.join(shared, "anchor", "left_semi"), "shared-passages")
    passages = places.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "stop")).alias("at"))

    # One document that holds each distinct passage supplies its words.
    wanted = passages.groupBy("at.row").agg(F.collect_list(F.struct("at.start", "at.stop", "anchor", "content", "copies")).alias("places"))
    texts = docs.select(row.alias("row"), F.col(text).alias("text")).join(wanted, "row")
    worded = texts.select(F.explode(F.arrays_zip("places", _slices_column("text", "places").alias("passage"))).alias("x")).select(
        "x.places.anchor", "x.places.content", F.least("x.places.copies", F.lit(2)).cast("int").alias("copies"), "x.passage")
    worded = materialize(worded, "passage-words")

    crowded = _crowded(worded, block)
    if crowded.isEmpty():
        found = _search(worded, window, shard_words)
    else:
        hot = worded.join(crowded, "anchor", "left_semi").dropDuplicates(["anchor", "content"])
        found = _search(worded.join(crowded, "anchor", "left_anti"), window, shard_words).unionByName(
            _search_crowded(hot, window, block, shard_words))
    found = found.groupBy("anchor", "content").agg(F.collect_set(F.struct("start", "stop")).alias("found"))
    return (places.join(found, ["anchor", "content"])
                  .select("row", F.transform("found", lambda s: F.struct(
                      (F.col("start") + s["start"]).alias("start"), (F.col("start") + s["stop"]).alias("stop"))).alias("spans"))
                  .groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _kept_column(text: str, spans: str) -> Column:
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        totals, removed, kept = [], [], []
        for body, here in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            words = (body or b"").split()
            gone = np.zeros(len(words) + 1, np.int64)
            if here:
                np.add.at(gone, [s["start"] for s in here], 1)
                np.add.at(gone, [s["stop"] for s in here], -1)
            stay = np.cumsum(gone)[:-1] == 0
            totals.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            kept.append(b" ".join([w for w, s in zip(words, stay.tolist()) if s]).decode())
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                          ["n_words", "n_removed", "kept_text"])

    return F.arrow_udf(keep, "n_words long, n_removed long, kept_text string")(F.col(text), F.col(spans))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_removed`` and ``kept_text``, the words outside repeated windows joined by one space.

    Words are runs without ASCII white space. All windows are judged on the
    input, and one that occurs twice in the same document is repeated too. Null
    texts have no words. Repeated rows count as separate documents and each
    keeps its row; added columns replace input columns of the same name.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    found = repeated_places(docs, window, doc_id, text, **limits).select(F.col("row").alias("_row"), F.col("spans").alias("_spans"))
    return (docs.select(columns).join(found, F.xxhash64(doc_id, text) == F.col("_row"), "left")
                .withColumn("_kept", _kept_column(text, "_spans")).select(*columns, "_kept.*"))

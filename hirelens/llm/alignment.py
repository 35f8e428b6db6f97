"""Alignment of two tokenizers over a corpus.

Both tokenizers cut every document into tokens that spell the same bytes.
Where tokens of both end at the same byte, the text falls into groups, and the
tokens of a group are linked. How many documents link two token ids tells how
surely one stands for the other, as when embeddings or scores are carried from
one vocabulary to another.

The token ends of a block of documents are merged in lockstep: one state
vector holds a pointer into either tokenization for every document, each step
moves all of them at once, and finished documents leave the vector. Long
documents are merged as several stretches, so that steps stay few.

Counts over the corpus are gathered block by block: a block lists each pair of
ids once with its number of documents, and gets the corpus-wide counts of just
these pairs back. Frequent pairs so cost one row a block, not one a document.
"""

import hashlib
import json
import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.plans.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

BLOCK_BYTES = 4 << 20  # text aligned at once
STRETCH = 2048  # tokens that one pointer passes at most
WIDE = 4096  # links from which a group's repeated ids are counted before they are paired


def byte_of_letter() -> dict:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    encode: object  # texts to lists of ids
    spelled: list  # the bytes of every id
    lengths: np.ndarray


#: How byte-level vocabularies part a text before merging.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def byte_level(path: str) -> Vocabulary:
    """A byte-level vocabulary file whose ids follow the order of merges; names of special tokens in texts are plain text."""
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["id"] for token in stored["added_tokens"]}
    letters = byte_of_letter()
    ranks = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items() if i not in special}
    encoding = Encoding("byte-level", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    return Vocabulary(lambda texts: [encoding.encode_ordinary(t) for t in texts], spelled, np.array([len(s) for s in spelled]))


@lru_cache(maxsize=4)
def pieces(path: str) -> Vocabulary:
    """A vocabulary of pieces with single bytes for all that no piece covers."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spell = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    spelled = [spell(i) for i in range(model.get_piece_size())]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), spelled, np.array([len(s) for s in spelled]))


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple:
    """Overlapping tokens ``(i, j)`` and the counts ``(of a, of b)`` of tokens before each common end.

    The ends ascend over all documents and ``starts`` holds the first token of
    each in ``ends_a``; both tokenizations end every document at the same byte.
    """
    starts = np.unique(np.concatenate([starts, np.arange(0, len(ends_a), STRETCH)]))
    begin = np.where(starts > 0, ends_a[starts - 1], 0)
    state = np.stack([starts, np.searchsorted(ends_b, begin, "right"), np.append(starts, len(ends_a))[1:]])
    links, cuts = [], []
    while state.shape[1]:
        links.append(state[:2].copy())
        a, b = ends_a[state[0]], ends_b[state[1]]
        state[0] += a <= b
        state[1] += b <= a
        cuts.append(state[:2, a == b])
        going = state[0] < state[2]
        if not going.all():
            state = state[:, going]
    empty = [np.zeros((2, 0), np.int64)]
    return np.concatenate(links or empty, axis=1), np.sort(np.concatenate(cuts or empty, axis=1), axis=1)


def _tokens(texts: list, a: Vocabulary, b: Vocabulary) -> tuple:
    """Ids of all texts under ``a`` and ``b``, one after another, with the texts' bounds in each."""
    ids, sizes = ([], []), ([], [])
    for chunk in (texts[i:i + 64] for i in range(0, len(texts), 64)):
        for text, *both in zip(chunk, a.encode([" " + t for t in chunk]), b.encode(chunk)):
            whole = (" " + text).encode()
            sound = text and all(b"".join(map(v.spelled.__getitem__, x)) == whole for v, x in zip((a, b), both))
            for side, found in enumerate(both):
                ids[side].append(np.array(found if sound else [], np.int32))
                sizes[side].append(len(ids[side][-1]))
    flat = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in ids)
    return *flat, *(np.cumsum([0, *n]) for n in sizes)


def _products(ids_a, ids_b, cuts, size) -> tuple:
    """Places in ``ids_a`` and ``ids_b`` of every pair inside the groups that end at ``cuts``."""
    many = size[0] * size[1]
    group = np.repeat(np.arange(len(many)), many)
    within = np.arange(len(group)) - np.repeat(np.cumsum(many) - many, many)
    begin = cuts - size
    return begin[0][group] + within // size[1][group], begin[1][group] + within % size[1][group]


def _spell_groups(ids_a, ids_b, cuts, size, first) -> list:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``; ``first`` holds the document bounds in groups."""
    most = int(max(ids_a.max(initial=0), ids_b.max(initial=0))) + 1
    spelled = [f"{i}{sign}" for sign in ",|;" for i in range(most)]
    last_a, last_b = ids_a.copy(), ids_b.copy()
    last_a[cuts[0] - 1] += most
    last_b[cuts[1] - 1] += 2 * most
    # Every token stands behind those of earlier groups and, for b, behind its own group's a.
    order = np.empty(len(ids_a) + len(ids_b), np.int32)
    order[np.arange(len(ids_a)) + np.repeat(cuts[1] - size[1], size[0])] = last_a
    order[np.arange(len(ids_b)) + np.repeat(cuts[0], size[1])] = last_b
    bounds = np.concatenate([[0], cuts.sum(axis=0)])[first]
    return ["".join(map(spelled.__getitem__, order[a:b].tolist()))[:-1] for a, b in zip(bounds, bounds[1:])]


@dataclass
class Aligned:
    """What one block of documents yields; pairs are numbered within the block."""

    counts: dict  # n_a, n_b, n_groups, n_links: one value a document
    groups: list  # the groups of each document, as text
    first: np.ndarray  # bounds of the documents in pair and times
    pair: np.ndarray
    times: np.ndarray
    ids: np.ndarray  # (2, pairs): the ids of each pair
    docs: np.ndarray  # documents holding each pair


def align(texts: list, a: Vocabulary, b: Vocabulary) -> Aligned:
    """Aligns the tokens of ``a`` over a space and the text with those of ``b``, which adds the space itself."""
    ids_a, ids_b, first_a, first_b = _tokens([t or "" for t in texts], a, b)
    starts = np.unique(first_a[:-1][np.diff(first_a) > 0])
    (i, j), cuts = merge_in_lockstep(np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b]), starts)
    size = np.diff(cuts, prepend=0)
    first_group = np.searchsorted(cuts[0], first_a, "right")  # every document ends with a cut
    doc_of = np.repeat(np.arange(len(texts)), np.diff(first_a))
    width, span = len(b.spelled), len(a.spelled) * len(b.spelled)
    key = lambda i, j: doc_of[i] * span + ids_a[i].astype(np.int64) * width + ids_b[j]

    # Tokens of a group overlap all of the other side, unless both sides have several.
    several = (size > 1).all(axis=0)
    wide = several & (size[0] * size[1] > WIDE)
    plain = ~np.repeat(several, size[0])[i]
    found, times = np.unique(np.concatenate([key(i[plain], j[plain]), key(*_products(ids_a, ids_b, *(
        x[:, several & ~wide] for x in (cuts, size))))]), return_counts=True)
    for g in np.flatnonzero(wide):  # count repeated ids before pairing them
        (x, times_x), (y, times_y) = (np.unique(ids[end - n:end], return_counts=True)
                                      for ids, end, n in zip((ids_a, ids_b), cuts[:, g], size[:, g]))
        found = np.append(found, doc_of[cuts[0, g] - 1] * span + (x.astype(np.int64)[:, None] * width + y).ravel())
        times = np.append(times, np.outer(times_x, times_y))
    if wide.any():
        found, same = np.unique(found, return_inverse=True)
        summed = np.zeros(len(found), np.int64)
        np.add.at(summed, same, times)
        times = summed

    keys, pair = np.unique(found % span, return_inverse=True)
    links = np.concatenate([[0], np.cumsum(size[0] * size[1])])[first_group]
    return Aligned({"n_a": np.diff(first_a), "n_b": np.diff(first_b), "n_groups": np.diff(first_group), "n_links": np.diff(links)},
                   _spell_groups(ids_a, ids_b, cuts, size, first_group), np.searchsorted(found, np.arange(len(texts) + 1) * span),
                   pair, times, np.stack([keys // width, keys % width]), np.bincount(pair, minlength=len(keys)))


STORED = ("doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pair array<int>, "
          "times array<long>, pairs array<struct<pair:int,a:int,b:int,docs:long>>")


def _blocks(batches, most: int):
    """Ids and texts of whole documents, about ``most`` bytes at a time."""
    for batch in batches:
        sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        ends = np.flatnonzero(np.diff(sizes // most, append=-1)) + 1
        for start, end in zip([0, *ends], ends):
            yield batch["doc_id"].slice(start, end - start), batch["text"].slice(start, end - start).to_pylist()


def _aligned_rows(path_a: str, path_b: str):

    def rows(batches):
        a, b = byte_level(path_a), pieces(path_b)
        base = TaskContext.get().partitionId() << 32
        for n, (ids, texts) in enumerate(_blocks(batches, BLOCK_BYTES)):
            found = align(texts, a, b)
            lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(values, kind))
            listed = pa.StructArray.from_arrays([
                pa.array(np.arange(len(found.docs)), pa.int32()), *[pa.array(i, pa.int32()) for i in found.ids],
                pa.array(found.docs, pa.int64())], ["pair", "a", "b", "docs"])
            # The first row of a block carries its pairs.
            bounds = pa.array([0] + [len(listed)] * len(texts), pa.int32())
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([base + n] * len(texts), pa.int64()), *[pa.array(c, pa.int64()) for c in found.counts.values()],
                pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups]),
                lists(found.pair, pa.int32()), lists(found.times, pa.int64()), pa.ListArray.from_arrays(bounds, listed)],
                ["doc_id", "block", *found.counts, "groups_sha256", "pair", "times", "pairs"])

    return rows


def _add_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums the corpus-wide counts of the linked pairs over each document of a block."""
    counts = counts.sort_by("pair")
    docs = docs.combine_chunks()
    pair, times = (docs[c].combine_chunks() for c in ("pair", "times"))
    ends = np.cumsum([0, *pair.value_lengths().to_pylist()])
    pair, times = pair.flatten().to_numpy(), times.flatten().to_numpy()
    sums = {}
    for name, value in (("n_best", "is_best"), ("count_sum", "docs")):
        weighted = counts[value].to_numpy().astype(np.int64)[pair] * times if len(pair) else times
        sums[name] = np.diff(np.concatenate([[0], np.cumsum(weighted)])[ends])
    for name, values in sums.items():
        docs = docs.append_column(name, pa.array(values, pa.int64()))
    return docs.select(RESULT)


RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _with_pairs(docs: DataFrame, path_a: str, path_b: str) -> tuple:
    stored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_aligned_rows(path_a, path_b), STORED)
    stored = materialize(stored, "aligned-documents")
    held = stored.where(F.size("pairs") > 0).select(F.col("block").alias("holder"), F.inline("pairs"))
    totals = held.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    # An id of one vocabulary has at most as many partners as the other has ids.
    return stored, held, totals.withColumn("is_best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def linked_ids(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``a, b, docs, is_best``: linked token ids, the documents that link them, and whether ``b`` is the best match of ``a``."""
    return _with_pairs(docs, path_a, path_b)[2]


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``RESULT`` for every row of ``docs(doc_id, text)``.

    ``path_a`` is a byte-level vocabulary and ``path_b`` one of pieces.
    ``n_groups`` counts the stretches between common token ends and ``n_links``
    the token pairs in them; ``count_sum`` adds up in how many documents each
    linked id pair is found and ``n_best`` counts links to the most frequent
    partner of their ``a`` id, ties included. A text that is null or empty, or
    whose bytes a tokenizer changes, has no tokens: zeros and an empty
    ``groups_sha256``. Repeated rows count as documents of their own; other
    columns are ignored.
    """
    stored, held, totals = _with_pairs(docs, path_a, path_b)
    counts = held.join(totals, ["a", "b"]).select("holder", "pair", totals["docs"], "is_best")
    return stored.drop("pairs").groupBy("block").cogroup(counts.groupBy("holder")).applyInArrow(
        _add_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")

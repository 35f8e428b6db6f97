"""Shards of near-equal bytes by a histogram sort.

Every document gets a 63-bit sort key whose high bits come from its text and
whose low bits from its id, so equal texts stand side by side and yet a text
repeated a million times can still be cut anywhere. The sort never samples:
each round counts the exact bytes of every key cell that may hold a part
boundary, then refines only those cells, until each boundary lies within the
tolerance of its byte target (or a single row cannot be cut). With the
boundaries known, the rows are exchanged once.

Each shard consists of several consecutive parts, one sort group each. Their
number grows with the bytes, so no task ever orders much more than
``part_bytes``; a row's slot is its part's offset plus its place in the part.
"""

from bisect import bisect_left
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.texts import whole_text
from hirelens.plans.storage import materialize

KEY_BITS = 63
#: Key bits resolved by the first count, at least, and by each refinement.
FIRST_BITS, NEXT_BITS = 13, 10


def byte_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus one, so that empty documents count too."""
    return (F.octet_length(whole_text(text)) + 1).cast("long")


def sort_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Text hash in the high 31 bits, id hash in the low 32: never negative."""
    high = F.shiftrightunsigned(F.xxhash64(whole_text(text)), 33)
    low = F.xxhash64(F.col(doc_id)).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(high, 32).bitwiseOR(low)


def byte_splitters(keyed: DataFrame, total: int, shards: int, parts_per_shard: int, tolerance: float = 0.0001) -> list[int]:
    """``shards * parts_per_shard - 1`` ascending keys that cut ``keyed(key, size)``, ``total`` bytes, into even parts.

    A boundary is accepted once the exact bytes below it are near its target:
    within ``tolerance`` of a shard between shards, within a quarter of a part
    inside a shard. A cell that holds a single row or a single key is not cut
    further. The driver sees one number per counted cell: 2^13 or some eight
    for each part in the first round, and 2^10 for each cell refined later.
    """
    parts = shards * parts_per_shard
    between = lambda j: tolerance * total / shards if j % parts_per_shard == 0 else total / parts / 4
    chosen = []
    shift, step = KEY_BITS, max(FIRST_BITS, (4 * parts).bit_length())
    # Of each cell that holds open boundaries: the bytes before its first key, and the boundaries with their slack.
    below = {0: (0, [(total * j / parts, between(j)) for j in range(1, parts)])}
    while below and total:
        inside = F.shiftright("key", shift).isin(list(below))
        shift -= step
        counted = keyed.where(inside).groupBy(F.shiftright("key", shift).alias("cell")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
        cells: dict[int, list] = {}
        for r in sorted(counted):
            cells.setdefault(r["cell"] >> step, []).append(r)
        refine = {}
        for parent, members in cells.items():
            before, wanted = below[parent]
            ends = list(accumulate((r["size"] for r in members), initial=before))
            for target, slack in wanted:
                i = max(bisect_left(ends, target), 1)
                cell = members[i - 1]
                off, key = min((abs(ends[k] - target), cell["cell"] + k - i + 1) for k in (i - 1, i))
                if off <= slack or cell["n"] == 1 or shift == 0:
                    chosen.append(min(key << shift, (1 << KEY_BITS) - 1))
                else:
                    refine.setdefault(cell["cell"], (ends[i - 1], []))[1].append((target, slack))
        below, step = refine, min(NEXT_BITS, shift)
    return sorted(chosen)


def _numbers(values: list[int]) -> Column:
    """One constant array, however many numbers it has."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>") if values else F.array().cast("array<long>")


def place_among(bounds: list[int], key: str) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by binary search."""
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    known = _numbers(bounds)
    return F.aggregate(_numbers(steps), F.lit(0).cast("long"), lambda at, step: F.when(
        F.get(known, (at + step - 1).cast("int")) <= F.col(key), at + step).otherwise(at)).cast("int")


def shard_documents(docs: DataFrame, shards: int = 8, least_parts: int = 16, part_bytes: int = 1 << 30,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``size`` (bytes), ``shard`` (from 0) and ``slot`` (gapless from 0).

    A null text has no bytes and a null id hashes like any other value.
    Repeated rows are kept, each with its own slot. Input columns named like
    an added one are replaced. An empty table gives an empty result. A shard is
    sorted in ``least_parts`` parts, or more of about ``part_bytes`` each.
    """
    docs = docs.select([c for c in docs.columns if c not in ("size", "shard", "slot")])
    keyed = materialize(docs.select(sort_key(doc_id, text).alias("key"), byte_size(text).alias("size")), "shard-keys")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    parts_per_shard = max(least_parts, ceil(total / shards / part_bytes))
    splitters = byte_splitters(keyed, total, shards, parts_per_shard)

    counts = {r["part"]: r["n"] for r in keyed.groupBy(place_among(splitters, "key").alias("part")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    offsets = []
    for shard in range(shards):
        parts = range(shard * parts_per_shard, (shard + 1) * parts_per_shard)
        offsets += accumulate((counts.get(p, 0) for p in parts[:-1]), initial=0)
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_key", "size"))
    return (docs.withColumns({"size": byte_size(text), "_key": sort_key(doc_id, text)})
                .withColumn("_part", place_among(splitters, "_key"))
                .withColumn("_place", place)
                .withColumns({"shard": F.floor(F.col("_part") / parts_per_shard).cast("int"),
                              "slot": F.get(_numbers(offsets), F.col("_part")) + F.col("_place") - 1})
                .drop("_key", "_part", "_place"))

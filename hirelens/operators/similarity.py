"""Near-duplicate postings by an exact set-similarity join.

Descriptions become sets of word 3-shingles hashed to 64 bits. Two sets with a
Jaccard index of t differ in at most (1 - t) / t of the smaller set's shingles,
so very similar sets are equal in most parts when shingles are dealt by their
hash into enough parts. Parts come in groups of three. With g groups and fewer
than 2g differences, some group has two equal parts; each two parts of a group
thus make a key, and no pair of similar sets lacks a common one.

What meets under a key is compared by a 64-bit sketch first: every shingle
flips one bit, so d differences leave at most d bits unequal. Only keys and
sketches are shuffled and compared; the sets of the few pairs that remain are
then read, and their exact Jaccard index is computed.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.plans.parallelism import spread
from hirelens.plans.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

# Maximal runs of Unicode letters and digits.
WORD = r"[\p{L}\p{N}]+"
SHINGLE_WIDTH = 3
#: Numbers of groups of parts. Sets of about the same size must be dealt alike, so sizes share a number; larger steps than 1/t keep a set to two of them.
GROUPS = np.unique(np.concatenate([np.arange(1, 5), np.ceil(4 * 1.4 ** np.arange(1, 50))]).astype(np.int64))


def shingle_set(words: str, width: int = SHINGLE_WIDTH) -> Column:
    """Sorted distinct hashes of all runs of ``width`` words; needs at least that many words."""
    starts = F.sequence(F.lit(0), F.size(words) - width)
    return F.sort_array(F.array_distinct(F.transform(
        starts, lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(width)]))))


def most_differences(size, threshold: float):
    """Shingles in which a set of ``size`` and one at least as large may differ at the threshold."""
    return np.floor(size * (1 - threshold) / threshold + 1e-6).astype(np.int64)


def _level(size, threshold: float):
    return np.searchsorted(GROUPS, most_differences(size, threshold) // 2 + 1)


def _keys(threshold: float):
    """Rows ``set_id, sketch, most, key`` for ``set_id, sh``, ``most`` being the differences allowed.

    A set has the keys of its own size and those of the largest set that may be similar to it."""

    def keys(batches):
        for batch in batches:
            sets = batch.column("sh")
            size = sets.value_lengths().to_numpy().astype(np.int64)
            if not len(size):
                continue
            shingles = sets.flatten().to_numpy().view(np.uint64)
            sketch = np.bitwise_xor.reduceat(np.uint64(1) << (shingles >> np.uint64(58)), np.cumsum(size) - size).view(np.int64)
            most = most_differences(size, threshold)
            low, high = _level(size, threshold), _level(np.floor(size / threshold + 1e-6), threshold)
            for level in np.unique(np.concatenate([low, high])):
                chosen = (low <= level) & (level <= high) & (most > 0)  # with no difference allowed only equal sets are similar
                held, parts = np.flatnonzero(chosen), 3 * int(GROUPS[level])
                own = shingles[np.repeat(chosen, size)]
                place = np.repeat(np.arange(len(held)) * parts, size[held]) + (own % np.uint64(parts)).astype(np.int64)
                sums = np.zeros(len(held) * parts, np.uint64)
                np.add.at(sums, place, (own ^ (own >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15))
                sums = sums.reshape(len(held), parts // 3, 3)
                pairs = (sums ^ (sums >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F) + np.roll(sums, 1, axis=2)
                pairs += (np.arange(parts, dtype=np.uint64).reshape(-1, 3) + np.uint64(int(level) << 32)) * np.uint64(0x165667B19E3779F9)
                key = (pairs >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel()  # what meets by accident differs in its sketch
                rows = np.repeat(held, parts)
                yield pa.RecordBatch.from_arrays([batch.column("set_id").take(pa.array(rows)), pa.array(sketch[rows]), pa.array(most[rows].astype(np.int32)),
                                                  pa.array(key)], ["set_id", "sketch", "most", "key"])

    return keys


def near_duplicate_postings(lines: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of postings (``job_id_a < job_id_b``) whose description shingle
    sets have Jaccard index >= ``threshold``, with that exact index.

    Postings with the same set form one class. Only classes are indexed and
    compared, so boilerplate repeated on thousands of postings is one entry;
    the pairs of postings are written out at the end."""
    words = F.regexp_extract_all(F.lower("description_snippet"), F.lit(WORD), F.lit(0))
    docs = (spread(lines.where(F.col("job_id").isNotNull() & F.col("description_snippet").isNotNull())
                        .select("job_id", "description_snippet"), "job_id")
            .select("job_id", "description_snippet", words.alias("words"))
            .select("job_id", "description_snippet", F.when(F.size("words") >= SHINGLE_WIDTH, F.xxhash64(shingle_set("words"))).alias("set_id")))
    docs = materialize(docs, "descriptions").where("set_id IS NOT NULL")

    def with_sets(df: DataFrame) -> DataFrame:
        return df.withColumn("words", words).withColumn("sh", shingle_set("words")).drop("words", "description_snippet")

    classes = docs.groupBy("set_id").agg(F.min("job_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    classes = materialize(classes, "equal-descriptions")
    sets = docs.join(classes, "set_id", "left").where("first IS NULL OR first = job_id").select("set_id", "description_snippet")
    keys = with_sets(sets).mapInArrow(_keys(threshold), "set_id long, sketch long, most int, key int")
    side = lambda df, name: df.select("key", *[F.col(c).alias(f"{c}_{name}") for c in ("set_id", "sketch", "most")])
    met = side(keys, "a").join(side(keys, "b"), "key").where(
        (F.col("set_id_a") < F.col("set_id_b")) & (F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= F.least("most_a", "most_b")))
    candidates = materialize(met.select("set_id_a", "set_id_b").distinct(), "similar-descriptions")

    named = candidates.select(F.explode(F.array("set_id_a", "set_id_b")).alias("set_id")).distinct()
    read = with_sets(docs.join(named, "set_id", "left_semi")).select("set_id", "sh").dropDuplicates(["set_id"])
    read = materialize(read, "compared-sets")
    common = F.size(F.array_intersect("sh_a", "sh_b"))
    scored = (candidates.join(read.select(F.col("set_id").alias("set_id_a"), F.col("sh").alias("sh_a")), "set_id_a")
                        .join(read.select(F.col("set_id").alias("set_id_b"), F.col("sh").alias("sh_b")), "set_id_b")
                        .select("set_id_a", "set_id_b", (common / (F.size("sh_a") + F.size("sh_b") - common)).alias("similarity")))
    equal = classes.select(F.col("set_id").alias("set_id_a"), F.col("set_id").alias("set_id_b"), F.lit(1.0).alias("similarity"))
    alike = scored.where(F.col("similarity") >= threshold).unionByName(equal)

    ids = docs.select("set_id", "job_id")
    pairs = (alike.join(ids.select(F.col("set_id").alias("set_id_a"), F.col("job_id").alias("one")), "set_id_a")
                  .join(ids.select(F.col("set_id").alias("set_id_b"), F.col("job_id").alias("other")), "set_id_b"))
    pairs = pairs.where((F.col("set_id_a") != F.col("set_id_b")) & (F.col("one") != F.col("other")) | (F.col("one") < F.col("other")))
    return pairs.groupBy(F.least("one", "other").alias("job_id_a"), F.greatest("one", "other").alias("job_id_b")).agg(
        F.max("similarity").alias("similarity"))

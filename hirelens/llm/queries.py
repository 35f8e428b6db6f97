"""Ready-made corpus jobs over a folder of stored tables.

Each function takes a session and the folder, applies one operator with its
production parameters to a whole table and returns one row per input row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import alignment, credentials, decontamination, licences, mixing, personal_data, quality, sharding, simhash, substrings
from hirelens.llm import main_text as page_text
from hirelens.llm.texts import whole_text


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("long")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of sources weighted 5, 2, 1 takes from every document."""
    return mixing.mixed_counts(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def credential_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and linked credential parts in every document, with their positions."""
    found = credentials.find_credentials(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[_counted(F.col("base"), k).alias(f"n_{k}") for k in credentials.BASE],
        F.sha2(credentials.span_list(F.col("base")), 256).alias("base_sha256"),
        credentials.span_list(F.concat("base", "linked")).alias("spans"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = licences.scan_licences(table(spark, folder, "documents").select("doc_id", "text"))
    labels = lambda hits: F.array_join(F.array_sort(F.array_distinct(hits["label"])), ",")
    starts, hits = F.col("phrases.at"), F.concat("phrases", "notices")
    return docs.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(hits).alias("labels"),
        F.coalesce(F.array_max(hits["score"]), F.lit(0.0)).alias("score"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes, with a gapless slot for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.encode(whole_text("text"), "UTF-8")))
    return sharding.shard_documents(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints within four bits."""
    groups = simhash.group_documents(table(spark, folder, "documents"), width=4, max_distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    docs = decontamination.benchmark_matches(table(spark, folder, "documents").select("doc_id", "text"),
                                             table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return docs.withColumn("n_hit", decontamination.words_hit()).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the learned quality rules for every document."""
    docs = quality.judge_quality(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    return docs.select("doc_id", *[f"counts.{c}" for c in quality.COUNTS[:5]], "base_failed", "kept")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages").withColumn("text", page_text.main_text_column("html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 35-word windows that occur elsewhere."""
    docs = substrings.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"), window=35)
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in every document, with their positions."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    count = lambda n: F.size(F.filter("plain", lambda s: s["kind"] == n)).cast("long")
    return found.select("doc_id", *[count(n).alias(f"n_{kind}") for n, kind in enumerate(personal_data.KINDS)],
                        F.sha2(personal_data.span_list(F.col("plain")), 256).alias("base_sha256"),
                        personal_data.span_list(F.concat("plain", "learned")).alias("spans"))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary match those of a vocabulary of pieces in every document.

    ``tokenizers`` is the folder of both files on every executor; the environment variable TOKENIZER_DIR names it otherwise.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.align_documents(table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                                     os.path.join(files, "piece_bpe_32k.model"))

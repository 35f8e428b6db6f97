"""Merges read only the columns that a step needs, and many tasks can share a delivery's lines."""

import os

import pyarrow.parquet as pq

from hirelens.functions.skills import SkillRules
from hirelens.operators import dedup
from hirelens.plans import incremental
from hirelens.plans.store import PostingStore
from hirelens.sources import tables


def test_lines_of_one_file_can_be_shared_out(spark, small_dir, scratch, monkeypatch):
    one_file = os.path.join(scratch, "one-file")
    tables.raw_postings(spark, small_dir).coalesce(1).write.parquet(one_file)
    raw, groups = spark.read.parquet(one_file), []
    monkeypatch.setattr(incremental, "ROW_GROUP_BYTES", 20_000, raising=False)
    monkeypatch.setattr(PostingStore, "merge", lambda store, batch, *args, **options: groups.append(
        sum(pq.ParquetFile(f.removeprefix("file://")).num_row_groups for f in batch.inputFiles())))
    incremental.merge_runs(PostingStore(spark, os.path.join(scratch, "shared-out")), raw, incremental.delivered_runs(raw), SkillRules())
    assert len(groups) == 1 and groups[0] > 1


def test_contents_stored_as_texts_still_count(spark, small_dir, scratch):
    lines = tables.raw_postings(spark, small_dir).limit(50)
    store = PostingStore(spark, os.path.join(scratch, "stored-texts"))
    store._write(lines.select(*dedup.CONTENT_KEY), "seen_content", 1)
    want = lines.select(*dedup.content_hashes())
    assert sorted(store._seen_content([1]).collect()) == sorted(want.collect())

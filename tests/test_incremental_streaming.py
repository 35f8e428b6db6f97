"""Incremental merges and streams end equal to the batch cleaning, across
re-deliveries, stops and restarts."""

import os
import time

from pyspark.sql import functions as F

from hirelens import tasks
from hirelens.functions import skills as skill_fns
from hirelens.plans import incremental, run
from hirelens.plans.store import PostingStore
from hirelens.sources import tables
from tests.support import spark_rows


def _same(a, b):
    assert sorted(map(repr, spark_rows(a))) == sorted(map(repr, spark_rows(b)))


def test_incremental_runs_equal_full_rebuild(spark, small_dir, scratch):
    raw = tables.raw_postings(spark, small_dir)
    aliases, blocked = tables.skill_aliases(spark, small_dir), tables.blocked_skills(spark, small_dir)
    rule_set = skill_fns.load_skill_rules(aliases, blocked)
    store = PostingStore(spark, os.path.join(scratch, "store-incremental"))
    runs = incremental.delivered_runs(raw)
    half = len(runs) // 2
    for i in range(0, half, 10):
        incremental.merge_runs(store, raw, runs[i:min(i + 10, half)], rule_set)
    # A merge stopped after writing some partitions, before its commit record.
    stopped = raw.where(F.col("scraped_at") == runs[half][1])
    store._write(stopped.select("job_id"), "seen_ids", runs[half][0])
    # Restart: the rest arrives, plus a re-delivered early run.
    assert not incremental.merge_runs(store, raw, runs[:1], rule_set)
    incremental.merge_runs(store, raw, runs[half:], rule_set)
    expected = tasks.clean_postings_table(spark, small_dir)
    _same(store.jobs(), expected)
    _same(store.quarantine(), tasks.quarantine_invalid(spark, small_dir))
    _same(store.pairs(), tasks.explode_skills_table(spark, small_dir))


def _deliver(spark, raw, folder, lo, hi):
    """Write lines [lo, hi) of the feed as one new file in ``folder``."""
    part = raw.where((F.col("line_no") >= lo) & (F.col("line_no") < hi))
    part.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # arrival order follows file modification time


def test_emitted_batch_is_written_once(spark, scratch):
    store = PostingStore(spark, os.path.join(scratch, "store-emit"))
    first = spark.range(3).select(F.col("id").alias("line_no"))
    store._emit(first, 7)
    store._emit(spark.range(5).select(F.col("id").alias("line_no")), 7)  # a repeated merge of batch 7
    got = spark.read.parquet(store.path("emitted")).collect()
    assert sorted(r.line_no for r in got) == [0, 1, 2]


def test_jobs_go_on_from_a_named_store(spark, small_dir, scratch):
    for job in (tasks.incremental_clean, tasks.stream_clean_postings):
        root = os.path.join(scratch, f"named-{job.__name__}")
        first = sorted(job(spark, small_dir, store=root).select("job_id", "salary_vs_median_pct").collect(), key=str)
        merged = PostingStore(spark, root).committed()
        again = sorted(job(spark, small_dir, store=root).select("job_id", "salary_vs_median_pct").collect(), key=str)
        assert first and again == first and PostingStore(spark, root).committed() == merged


def test_no_published_run_is_no_error(spark, scratch):
    assert run.latest_run(spark, os.path.join(scratch, "never-published")) is None

"""Results do not depend on how tables are stored, how large rule tables are or when a store is read."""

import os

from pyspark.sql import functions as F

from hirelens import tasks
from hirelens.functions import skills as skill_fns
from hirelens.operators import audit, cleaning, dedup
from hirelens.operators.graph import connected_components
from hirelens.plans.clean import clean_postings
from hirelens.plans.incremental import incremental_clean
from hirelens.sources import tables
from tests.support import spark_rows


def rows(df):
    return sorted(map(repr, spark_rows(df)))


def test_streams_read_tables_of_several_files(spark, small_dir, scratch):
    folder = os.path.join(scratch, "several-files")
    for name in ("raw_postings", "board_pages", "skill_aliases", "blocked_skills"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert rows(tasks.stream_dedup_postings(spark, folder)) == rows(tasks.dedup_postings(spark, small_dir))
    assert rows(tasks.stream_job_cards(spark, folder)) == rows(tasks.extract_job_cards(spark, small_dir))
    assert rows(tasks.stream_clean_postings(spark, folder)) == rows(tasks.clean_postings_table(spark, small_dir))


def test_deduplication_of_repartitioned_lines(spark, small_dir):
    raw = tables.raw_postings(spark, small_dir)
    assert rows(dedup.dedup_postings(raw.repartition(7))) == rows(dedup.dedup_postings(raw))


def test_rule_tables_of_any_size(spark, small_dir):
    raw = tables.raw_postings(spark, small_dir).limit(200)
    aliases, blocked = tables.skill_aliases(spark, small_dir), tables.blocked_skills(spark, small_dir)
    large = aliases.unionByName(spark.range(20_001).select(F.format_string("alias-%d", "id").alias("alias"), F.lit("X").alias("canonical")))
    rules = skill_fns.load_skill_rules(large, blocked)
    assert isinstance(rules, skill_fns.RuleTables)
    lines = dedup.dedup_postings(raw)
    pick = lambda r: cleaning.normalize_skills(lines, r).select("line_no", "skills_list", "num_skills")
    assert rows(pick(rules)) == rows(pick(skill_fns.load_skill_rules(aliases, blocked)))
    assert rows(audit.skill_alias_coverage(raw, large, blocked)) == rows(audit.skill_alias_coverage(raw, aliases, blocked))


def test_store_follows_a_moved_date(spark, small_dir, scratch):
    args = [f(spark, small_dir) for f in (tables.raw_postings, tables.skill_aliases, tables.blocked_skills)]
    root = os.path.join(scratch, "moved-date")
    incremental_clean(spark, *args, root, as_of="2025-06-30", runs_per_delivery=1000)
    later = incremental_clean(spark, *args, root, as_of="2025-09-30", runs_per_delivery=1000)
    assert rows(later) == rows(clean_postings(*args, as_of="2025-09-30").jobs)


def test_long_chains_are_one_component(spark):
    nodes = spark.range(2001).select(F.col("id").alias("node"))
    edges = spark.range(2000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(nodes, edges)
    assert found.count() == 2001 and found.where("component != 0").count() == 0


def test_lines_that_stay_pass_without_a_shuffle(spark, small_dir, scratch):
    """Over many files, whole rows only meet the numbers of dropped and repeated lines."""
    tables.raw_postings(spark, small_dir).repartition(32).write.parquet(f"{scratch}/many-files")
    spark.conf.set("spark.sql.files.openCostInBytes", "128MB")  # one file a task
    try:
        raw = spark.read.parquet(f"{scratch}/many-files")
        got = dedup.dedup_postings(raw)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1  # of repeated lines
        want = dedup.dedup_postings(tables.raw_postings(spark, small_dir))
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")

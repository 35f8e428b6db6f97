"""Incremental cleaning: merge newly delivered collection runs into the store.

A collection run is the set of lines sharing one ``scraped_at``; runs are
delivered in order of their first line. Runs already recorded in the store
are ignored, so a re-delivered run changes nothing, and a stopped merge is
simply repeated on restart (its partitions are overwritten, its commit
record is written last)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import rules
from hirelens.functions import skills as skill_fns
from hirelens.plans.storage import materialize
from hirelens.plans.store import ROW_GROUP_BYTES, PostingStore


def delivered_runs(raw: DataFrame) -> list:
    """(first line_no, scraped_at) of each run, in delivery order.
    One row per collection run: metadata, not posting rows."""
    runs = raw.groupBy("scraped_at").agg(F.min("line_no").alias("first_line")).collect()
    return sorted((r["first_line"], r["scraped_at"]) for r in runs)


def merge_runs(store: PostingStore, raw: DataFrame, runs, skill_rules, as_of=rules.DEFAULT_AS_OF) -> bool:
    """Merge the given runs (in order, together) as one batch keyed by their first line."""
    return merge_deliveries(store, raw, [runs], skill_rules, as_of) > 0


def merge_deliveries(store: PostingStore, raw: DataFrame, deliveries, skill_rules, as_of=rules.DEFAULT_AS_OF) -> int:
    """Merge lists of runs one after the other, each as one batch keyed by its first line, and return how many brought new runs.

    A delivery's lines lie close together in ``raw``, often in one file that one
    task must read. So all new lines are first copied, by all tasks at once, to
    small row groups that know their delivery."""
    done = store.committed_runs()
    todo = [[(first, run) for first, run in runs if run not in done] for runs in deliveries]
    todo = [runs for runs in todo if runs]
    if not todo:
        return 0
    numbers = store.spark.createDataFrame([(run, n) for n, runs in enumerate(todo) for _, run in runs], "scraped_at string, delivery int")
    lines = materialize(raw.join(F.broadcast(numbers), "scraped_at").select(*raw.columns, "delivery"), "delivered-lines", ROW_GROUP_BYTES)
    for n, runs in enumerate(todo):
        store.merge(lines.where(F.col("delivery") == n).drop("delivery"), runs[0][0], skill_rules, as_of, runs=[run for _, run in runs])
    return len(todo)


def incremental_clean(spark: SparkSession, raw: DataFrame, aliases: DataFrame, blocked: DataFrame, store_root: str,
                      as_of=rules.DEFAULT_AS_OF, runs_per_delivery: int = 1) -> DataFrame:
    """Merge every run of ``raw`` not yet in the store, ``runs_per_delivery``
    runs at a time, and return the stored cleaned postings."""
    store = PostingStore(spark, store_root)
    rule_set = skill_fns.load_skill_rules(aliases, blocked)
    runs = delivered_runs(raw)
    deliveries = [runs[i:i + runs_per_delivery] for i in range(0, len(runs), runs_per_delivery)]
    merge_deliveries(store, raw, deliveries, rule_set, as_of)
    return store.jobs(as_of)

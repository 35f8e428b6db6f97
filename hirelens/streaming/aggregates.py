"""Running aggregates over the stream of cleaned postings.

Both are stateful streaming aggregations without a watermark: the state
holds one row per group (week and role, or skill), which stays small, and
late postings for long-past weeks still update their week. Results go to a
snapshot table rewritten by each micro-batch (complete output mode)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.dates import week_start
from hirelens.plans.store import PostingStore
from hirelens.streaming.postings import emitted_schema, emitted_stream


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _run(agg: DataFrame, store: PostingStore, name: str) -> str:
    out = f"{store.root}/{name}"
    query = (agg.writeStream.outputMode("complete")
             .foreachBatch(_snapshot_writer(out))
             .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def stream_weekly_postings(spark: SparkSession, store: PostingStore) -> DataFrame:
    """Postings per (Monday week start, role) over all emitted cleaned postings."""
    lines = emitted_stream(spark, store, emitted_schema(spark, store))
    agg = (lines.where(F.col("date_posted").isNotNull() & F.col("role_category").isNotNull())
                .groupBy(week_start(F.col("date_posted")).alias("week_start"), "role_category")
                .agg(F.count(F.lit(1)).alias("postings")))
    return spark.read.parquet(_run(agg, store, "weekly_postings"))


def stream_skill_counts(spark: SparkSession, store: PostingStore) -> DataFrame:
    """Postings per skill over all emitted cleaned postings (every skill kept)."""
    lines = emitted_stream(spark, store, emitted_schema(spark, store))
    agg = (lines.select(F.explode("skills_list").alias("skill"))
                .groupBy("skill").agg(F.count(F.lit(1)).alias("job_count")))
    return spark.read.parquet(_run(agg, store, "skill_counts"))

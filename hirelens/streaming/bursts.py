"""Hiring bursts: employers that open several positions of one role in one place within a short time.

Each micro-batch is condensed to one row for each employer, role, place and
collection run, then joined with the bursts still open. A burst is closed once no
line that still counts can extend it; closed bursts are written once and never
read again, so the state holds only the last months, however long the stream runs.
"""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators.cleaning import normalize_strings
from hirelens.plans.storage import empty_frame, materialize
from hirelens.schemas import RAW_SCHEMA
from hirelens.streaming.postings import run_posting_stream

OPENING = ["company", "role_category", "location"]
#: Days between two postings of one burst at most.
GAP_DAYS = 7
#: Days that a line may lag behind the latest time of the lines before it.
LATE_DAYS = 180
SMALLEST = 3

_DAY = 86_400_000_000
_BURST = "company string, role_category string, location string, first struct<at:long,text:string>, last struct<at:long,text:string>, postings long"


def joined_bursts(parts: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Parts of bursts, with a first and last time each, joined where they are at most ``gap_days`` apart."""
    in_time = Window.partitionBy(*OPENING).orderBy("first", "last")
    before = F.max("last.at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = parts.withColumn("starts", F.coalesce(F.col("first.at") - before > gap_days * _DAY, F.lit(True)).cast("int"))
    numbered = apart.withColumn("burst", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*OPENING, "burst").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("postings").alias("postings")).drop("burst")


def timed_lines(lines: DataFrame) -> DataFrame:
    """``line_no``, what the line offers, and its ``time`` (wall clock in microseconds, with its text); lines without a valid time are left out."""
    lines = normalize_strings(lines.select("line_no", *OPENING, "scraped_at"))
    clock = F.col("scraped_at").try_cast("timestamp_ntz")
    minutes = (F.unix_date(clock.cast("date")).cast("long") * 24 + F.hour(clock)) * 60 + F.minute(clock)
    at = minutes * 60_000_000 + (F.extract(F.lit("second"), clock) * 1_000_000).cast("long")
    return lines.select("line_no", *OPENING, F.struct(at.alias("at"), F.col("scraped_at").alias("text")).alias("time")).where("time.at IS NOT NULL")


def timely_parts(lines: DataFrame, latest: int | None, late_days: int = LATE_DAYS) -> DataFrame:
    """One part for each employer, role, place and collection run of timed ``lines``.

    A line is late if any line before it, in this batch or an earlier one
    (``latest``), is over ``late_days`` ahead. That depends on the order of lines
    alone, not on where batches are cut.
    """
    # One short row for each collection run is put in order here, never a line.
    runs = lines.groupBy("time").agg(F.min("line_no").alias("begins"))
    ahead = Window.orderBy("time.at").rangeBetween(late_days * _DAY + 1, Window.unboundedFollowing)
    runs = runs.select("time", F.min("begins").over(ahead).alias("late_from"))
    if latest is not None:
        runs = runs.where(F.col("time.at") >= latest - late_days * _DAY)
    timely = lines.dropna(subset=OPENING).join(runs, "time").where("late_from IS NULL OR line_no < late_from")
    return timely.groupBy(*OPENING, F.col("time").alias("first"), F.col("time").alias("last")).agg(F.count(F.lit(1)).alias("postings"))


def _merger(spark: SparkSession, root: str, gap_days: int, late_days: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        """Write the batch's closed bursts, the open ones and the latest time; a repeated batch overwrites its own."""
        lines, latest, parts = timed_lines(batch), None, []
        if batch_id:
            latest = spark.read.parquet(f"{root}/latest/batch={batch_id - 1}").first()[0]
            parts = [spark.read.schema(_BURST).parquet(f"{root}/open/batch={batch_id - 1}")]
        parts.append(timely_parts(lines, latest, late_days))
        bursts = materialize(joined_bursts(reduce(DataFrame.unionByName, parts), gap_days), "bursts")
        newest = lines.agg(F.greatest(F.max("time.at"), F.lit(latest).cast("long")).alias("latest")).first()[0]
        spark.range(1).select(F.lit(newest).cast("long").alias("latest")).write.mode("overwrite").parquet(f"{root}/latest/batch={batch_id}")
        closed = F.col("last.at") < (newest or 0) - (gap_days + late_days) * _DAY
        bursts.where(closed).write.mode("overwrite").parquet(f"{root}/closed/batch={batch_id}")
        bursts.where(~closed).write.mode("overwrite").parquet(f"{root}/open/batch={batch_id}")
        spark.range(1).select(F.lit(batch_id).alias("last")).write.mode("overwrite").parquet(f"{root}/merged")
    return merge


def follow_bursts(lines: DataFrame, root: str, gap_days: int = GAP_DAYS, late_days: int = LATE_DAYS, smallest: int = SMALLEST) -> DataFrame:
    """``company, role_category, location, first_seen, last_seen, postings``: bursts in all that the stream ``lines`` has
    brought so far. State and checkpoint lie under ``root``: with the same folder, the stream goes on where it stopped."""
    spark = lines.sparkSession
    lines.writeStream.foreachBatch(_merger(spark, root, gap_days, late_days)).option(
        "checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    try:
        last = spark.read.parquet(f"{root}/merged").first()[0]
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        bursts = empty_frame(spark, T.StructType.fromDDL(_BURST))  # nothing has arrived yet
    else:
        stored = spark.read.schema(_BURST)
        bursts = stored.parquet(f"{root}/closed").drop("batch").unionByName(stored.parquet(f"{root}/open/batch={last}"))
    return bursts.where(F.col("postings") >= smallest).select(
        *OPENING, F.col("first.text").alias("first_seen"), F.col("last.text").alias("last_seen"), "postings")


def stream_hiring_bursts(spark: SparkSession, source: str, store_root: str) -> DataFrame:
    """Bursts in the lines that have arrived under ``source``, each posting counted once."""
    store = run_posting_stream(spark, source, store_root, clean=False)
    lines = spark.readStream.schema(RAW_SCHEMA).parquet(store.path("dedup"))
    return follow_bursts(lines, store.path("hiring_bursts"))

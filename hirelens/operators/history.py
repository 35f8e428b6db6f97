"""Histories of postings that were collected more than once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators import cleaning

#: A new version starts when any of these changes.
WATCHED = ("title", "company", "location", "remote_type", "salary_midpoint")


def posting_versions(raw: DataFrame) -> DataFrame:
    """One row per unbroken series of a posting's lines that agree in ``WATCHED``, over cleaned text.

    Lines are ordered by collection time (nulls first), then feed position, so
    a run delivered late takes its place in time. A line delivered twice counts
    once; lines without a ``job_id`` are left out. All steps share one exchange
    by ``job_id``: a posting has at most a few lines per collection run.
    """
    lines = cleaning.normalize_strings(raw.select("line_no", "job_id", "scraped_at", *WATCHED))
    lines = cleaning.clean_salary(cleaning.normalize_remote_type(lines)).where(F.col("job_id").isNotNull())
    lines = lines.repartition("job_id").dropDuplicates(["job_id", "line_no"])

    in_time = Window.partitionBy("job_id").orderBy(F.col("scraped_at").asc_nulls_first(), "line_no")
    state = F.struct(*WATCHED)
    changed = lines.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(in_time)))
    numbered = changed.withColumn("version", F.sum(F.col("changed").cast("int")).over(in_time).cast("int"))
    versions = numbered.groupBy("job_id", "version").agg(
        *[F.first(c).alias(c) for c in WATCHED],  # equal on all lines of a version
        F.count(F.lit(1)).alias("lines"), F.min(F.struct("scraped_at", "line_no"))["scraped_at"].alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy("job_id").orderBy("version"))
    return versions.withColumn("valid_to", following)

"""Data-quality audits of a cleaning run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens import rules
from hirelens.functions import skills as skill_fns
from hirelens.functions.text import title_case
from hirelens.functions.numeric import round_half_even
from hirelens.functions.salary import annualize
from hirelens.functions.text import clean_text
from hirelens.operators import cleaning, dedup


def _pct_removed(before, after):
    removed = before - after
    return F.when(before > F.lit(0), round_half_even(removed / before * F.lit(100.0), 2)).otherwise(F.lit(0.0))


def cleaning_funnel(raw: DataFrame, checked: DataFrame) -> DataFrame:
    """Rows before and after deduplication and validation, two rows.

    ``checked`` holds one row per deduplicated line with its failed rule."""
    raw_n = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = checked.agg(F.count(F.lit(1)).alias("dedup_rows"),
                       F.count_if(F.col("reason").isNull()).alias("valid_rows"))
    counts = raw_n.crossJoin(kept)
    steps = F.array(
        F.struct(F.lit(1).alias("ord"), F.lit("deduplication").alias("step"),
                 F.col("raw_rows").alias("rows_before"), F.col("dedup_rows").alias("rows_after"),
                 F.lit(rules.DEDUP_DETAIL).alias("detail")),
        F.struct(F.lit(2).alias("ord"), F.lit("remove_invalid").alias("step"),
                 F.col("dedup_rows").alias("rows_before"), F.col("valid_rows").alias("rows_after"),
                 F.lit(rules.INVALID_DETAIL).alias("detail")),
    )
    out = counts.select(F.inline(steps))
    return out.select(
        "ord", "step", "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        _pct_removed(F.col("rows_before").cast("double"), F.col("rows_after").cast("double")).alias("pct_removed"),
        "detail",
    ).orderBy("ord").drop("ord")


def cleaning_rule_counts(checked: DataFrame, bounds=rules.SALARY_BOUNDS) -> DataFrame:
    """How often hourly conversion, outlier nulling and the empty-skill case
    fire on deduplicated, trimmed lines before validation."""
    low, high = bounds
    annual = annualize(F.col("salary_parsed"))
    return checked.agg(
        F.count_if(F.col("salary_parsed") < F.lit(rules.HOURLY_BELOW)).alias("hourly_converted"),
        F.count_if((annual < F.lit(low)) | (annual > F.lit(high))).alias("salary_outliers"),
        F.count_if(F.col("num_skills") == F.lit(0)).alias("no_skill_postings"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row, one ``count_if(isNull)`` per column, named as the column."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def null_profile(jobs: DataFrame) -> DataFrame:
    """Null count per column of the cleaned table, only columns that have any."""
    counts = null_counts(jobs)
    long = counts.unpivot([], [F.col(f"`{c}`").cast("bigint") for c in jobs.columns],
                          "column_name", "null_count")
    return long.where(F.col("null_count") > F.lit(0))


def null_summary(jobs: DataFrame) -> DataFrame:
    """The null profile as one map column, for the cleaning report."""
    prof = null_profile(jobs)
    return prof.agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("column_name", "null_count"))))
                    .alias("null_summary"))


def source_quality(raw: DataFrame, checked: DataFrame) -> DataFrame:
    """The cleaning funnel broken down by job board (null is its own board)."""
    src = clean_text(F.col("source"))
    raw_side = raw.select(src.alias("source"), F.lit(1).alias("raw_rows"), F.lit(0).alias("survivors"),
                          F.lit(0).alias("invalid"), F.lit(0).alias("kept"))
    checked_side = checked.select(
        "source", F.lit(0).alias("raw_rows"), F.lit(1).alias("survivors"),
        F.col("reason").isNotNull().cast("int").alias("invalid"),
        F.col("reason").isNull().cast("int").alias("kept"))
    tot = raw_side.unionByName(checked_side).groupBy("source").agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("survivors").alias("survivors"),
        F.sum("invalid").alias("invalid_removed"), F.sum("kept").alias("kept"))
    return tot.select(
        "source", F.col("raw_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("survivors")).cast("bigint").alias("dedup_removed"),
        F.col("invalid_removed").cast("bigint"), F.col("kept").cast("bigint"))


def repost_counts(raw: DataFrame) -> DataFrame:
    """Postings collected on two or more distinct lines, with when and how often."""
    lines = raw.where(F.col("job_id").isNotNull()).select("job_id", "line_no", "scraped_at", "company")
    agg = lines.groupBy("job_id").agg(
        F.count_distinct("line_no").alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.min_by("scraped_at", "line_no").alias("first_scraped_at"),
        F.max_by("scraped_at", "line_no").alias("last_scraped_at"),
        F.count_distinct("company").alias("companies"),
    )
    return agg.where(F.col("lines") >= F.lit(2))


def duplicate_content_groups(raw: DataFrame, content_key=dedup.CONTENT_KEY) -> DataFrame:
    """Groups of first-per-id lines repeating title, company, location and
    date (raw text, nulls equal), with the line the deduplication keeps."""
    keys = raw.select("line_no", "job_id", *content_key)
    by_id = dedup.first_lines(keys.select("line_no", "job_id"), ["job_id"]).select("line_no")
    survivors = keys.join(by_id, "line_no", "left_semi")
    groups = survivors.groupBy(*content_key).agg(
        F.min("line_no").alias("kept_line_no"),
        F.min_by("job_id", "line_no").alias("kept_job_id"),
        F.count_distinct("line_no").alias("rows"),
    )
    return groups.where(F.col("rows") >= F.lit(2))


def skill_alias_coverage(raw: DataFrame, aliases: DataFrame, blocked: DataFrame) -> DataFrame:
    """Each distinct raw skill piece: how many lines hold it, whether the
    alias table maps it, and the name normalisation gives it."""
    exploded = raw.select("line_no", F.explode(F.array_distinct(skill_fns.skill_pieces(F.col("skills")))).alias("token"))
    counts = exploded.groupBy("token").agg(F.count_distinct("line_no").alias("lines"))
    mapped = aliases.select(F.col("alias").alias("token"), F.col("canonical").alias("target"), F.lit(True).alias("mapped"))
    name = F.coalesce("target", title_case(F.col("token")))
    return (counts.join(blocked.select(F.col("term").alias("token")), "token", "left_anti").join(mapped, "token", "left")
                  .select("token", F.when(F.length(name) >= F.lit(rules.MIN_SKILL_LENGTH), name).alias("canonical"),
                          F.coalesce("mapped", F.lit(False)).alias("via_alias"), "lines"))


__all__ = [
    "cleaning_funnel", "cleaning_rule_counts", "null_profile", "null_summary", "source_quality",
    "repost_counts", "duplicate_content_groups", "skill_alias_coverage",
]


def quarantine_reason_counts(quarantine: DataFrame) -> DataFrame:
    """How many deduplicated lines each validation rule set aside."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


#: Fields whose loss a broken collector would show first.
WATCHED_FIELDS = ("title", "company", "role_category", "date_posted", "salary_midpoint", "skills")


def collection_run_health(raw: DataFrame, skill_rules) -> DataFrame:
    """``scraped_at, source, field, lines, usable, expected_share, score`` for each collection run and job board.

    ``usable`` counts the lines whose field still holds something after
    cleaning. The share expected of a run is that of the board's earlier runs,
    drawn a little towards a half while these are few; ``score`` says how many
    standard deviations the run is off. A board's first run has neither."""
    lines = raw.select("line_no", "scraped_at", "source", *WATCHED_FIELDS).dropDuplicates(["line_no"])
    lines = cleaning.clean_salary(cleaning.parse_posting_dates(cleaning.normalize_strings(lines)))
    lines = cleaning.normalize_skills(lines, skill_rules)
    holds = {f: F.col(f).isNotNull() for f in WATCHED_FIELDS} | {"skills": F.col("num_skills") > 0}
    runs = lines.groupBy("scraped_at", "source").agg(F.count(F.lit(1)).alias("lines"), *[F.count_if(holds[f]).alias(f) for f in WATCHED_FIELDS])
    counts = runs.unpivot(["scraped_at", "source", "lines"], list(WATCHED_FIELDS), "field", "usable")
    # One row for each run is left, so even the largest board's history is short.
    earlier = Window.partitionBy("source", "field").orderBy("scraped_at").rowsBetween(Window.unboundedPreceding, -1)
    expected = (F.sum("usable").over(earlier) + 1) / (F.sum("lines").over(earlier) + 2)
    counts = counts.withColumn("expected_share", expected)
    spread = F.sqrt(F.col("expected_share") * (1 - F.col("expected_share")) / F.col("lines"))
    return counts.select("scraped_at", "source", "field", "lines", "usable", "expected_share",
                         ((F.col("usable") / F.col("lines") - F.col("expected_share")) / spread).alias("score"))

"""The market report as it would have read at each past month end."""

import calendar
import datetime as dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.dates import parse_iso_date
from hirelens.functions.numeric import round_half_even
from hirelens.functions.skills import load_skill_rules
from hirelens.operators import dedup
from hirelens.plans import reports
from hirelens.plans.clean import standardized_lines, validated
from hirelens.plans.storage import materialize, small_frame

EDITION_SCHEMA = T.StructType([
    T.StructField("edition_date", T.DateType()), T.StructField("total_jobs", T.LongType()),
    T.StructField("market_median", T.LongType()), T.StructField("remote_pct", T.DoubleType()),
    T.StructField("top_skill", T.StringType()), T.StructField("top_role", T.StringType()),
])

COLLECTION_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def collected_on(scraped_at: str = "scraped_at") -> Column:
    """Date of a ``yyyy-MM-ddTHH:mm:ss`` collection time, else null."""
    return F.when(F.col(scraped_at).rlike(COLLECTION_TIME), parse_iso_date(F.substring(scraped_at, 1, 10)))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, calendar.monthrange(m // 12, m % 12 + 1)[1]) for m in months]


def _figures(edition: dt.date, jobs: DataFrame, document: dict) -> tuple:
    failed = [key for key, entry in document["insights"].items() if "error" in entry]
    if failed:
        raise RuntimeError(f"analyses failed in the edition of {edition}: {', '.join(failed)}")
    entry = document["insights"]
    remote = jobs.agg(round_half_even(F.try_divide(F.count_if(F.col("remote_type") == "Remote"), F.count("remote_type")) * 100.0, 1)).first()[0]
    skills = {r["rank"]: r["skill"] for r in entry["top_skills"]["data"]}
    roles = [(-r["growth_index"], r["role"]) for r in entry["role_growth"]["data"]]
    return (edition, document["total_jobs_analyzed"], entry["skill_salary_premium"]["market_median"][0]["market_median"],
            remote, skills.get(1), min(roles)[1] if roles else None)


def monthly_editions(raw: DataFrame, aliases: DataFrame, blocked: DataFrame, out_dir: str) -> DataFrame:
    """One row of key figures per month; each edition's whole report is written to ``out_dir/<date>``.

    An edition holds the lines collected by its date, deduplicated among
    themselves and validated as of then, so lines that arrive later never change
    it. What a line says depends on no other line or date: every line is
    standardised once, for all editions.
    """
    spark = raw.sparkSession
    first, last = raw.agg(F.min(collected_on()), F.max(collected_on())).first()
    if not first:
        return small_frame(spark, [], EDITION_SCHEMA)
    lines = standardized_lines(raw.withColumn("collected", collected_on()), load_skill_rules(aliases, blocked))
    lines = materialize(lines.drop("description_snippet", "benefits", "skills", "scraped_at"), "standardized-lines")
    rows = []
    for edition in month_ends(first, last):
        seen = raw.where(collected_on() <= F.lit(edition))
        kept = dedup.keep_lines(lines.where(F.col("collected") <= F.lit(edition)), dedup.kept_lines(seen))
        result = validated(seen, kept, as_of=edition.isoformat())
        jobs = materialize(result.jobs, "edition-postings")
        _, document = reports.insight_report(spark, jobs, result.pairs)
        reports.write_text(spark, document, f"{out_dir.rstrip('/')}/{edition}")
        rows.append(_figures(edition, jobs, json.loads(document)))
    return small_frame(spark, rows, EDITION_SCHEMA)

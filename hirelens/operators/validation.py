"""Validation rules: which deduplicated postings are kept, and why others are not."""

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens import rules

MISSING_FIELD = "missing_field"
STALE_OR_UNDATED = "stale_or_undated"
NO_SKILLS = "no_skills"


def as_date(as_of) -> _dt.date:
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def stale_cutoff(as_of=rules.DEFAULT_AS_OF, days: int = rules.STALE_AFTER_DAYS) -> _dt.date:
    """Postings dated on or before this date are stale."""
    return as_date(as_of) - _dt.timedelta(days=days)


def failed_rule(as_of=rules.DEFAULT_AS_OF, days: int = rules.STALE_AFTER_DAYS,
                min_skills: int = rules.MIN_SKILLS_REQUIRED) -> Column:
    """The first validation rule a cleaned row fails, or null when it passes."""
    cutoff = F.lit(stale_cutoff(as_of, days))
    missing = F.col("title").isNull() | F.col("company").isNull() | F.col("role_category").isNull()
    stale = F.col("date_posted").isNull() | (F.col("date_posted") <= cutoff)
    return (F.when(missing, F.lit(MISSING_FIELD))
             .when(stale, F.lit(STALE_OR_UNDATED))
             .when(F.col("num_skills") < F.lit(min_skills), F.lit(NO_SKILLS)))


def with_reason(df: DataFrame, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return df.withColumn("reason", failed_rule(as_of))


def passing(df_with_reason: DataFrame) -> DataFrame:
    return df_with_reason.where(F.col("reason").isNull()).drop("reason")


def quarantined(df_with_reason: DataFrame) -> DataFrame:
    """One row per failing line with its first failed rule."""
    return df_with_reason.where(F.col("reason").isNotNull()).select("line_no", "job_id", "reason")

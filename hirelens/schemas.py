"""Declared schemas. Nothing in the package infers types from data."""

from pyspark.sql import types as T

RAW_COLUMNS = [
    ("job_id", T.StringType()),
    ("title", T.StringType()),
    ("role_category", T.StringType()),
    ("seniority", T.StringType()),
    ("company", T.StringType()),
    ("company_tier", T.StringType()),
    ("industry", T.StringType()),
    ("location", T.StringType()),
    ("remote_type", T.StringType()),
    ("is_remote", T.BooleanType()),
    ("salary_min", T.DoubleType()),
    ("salary_max", T.DoubleType()),
    ("salary_midpoint", T.StringType()),
    ("skills", T.StringType()),
    ("num_skills_required", T.IntegerType()),
    ("yoe_min", T.IntegerType()),
    ("yoe_max", T.IntegerType()),
    ("education_required", T.StringType()),
    ("visa_sponsorship", T.StringType()),
    ("benefits", T.StringType()),
    ("description_snippet", T.StringType()),
    ("source", T.StringType()),
    ("date_posted", T.StringType()),
    ("days_since_posted", T.IntegerType()),
    ("growth_trend", T.StringType()),
    ("company_size_tier", T.StringType()),
    ("scraped_at", T.StringType()),
    ("line_no", T.LongType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]
# The posting columns of a collection export, without the feed position.
POSTING_NAMES = [n for n in RAW_NAMES if n != "line_no"]

# Columns the cleaning cannot run without.
REQUIRED_COLUMNS = ["job_id", "title", "company", "role_category", "salary_midpoint"]

# Columns removed from the cleaned table (line_no is the feed position only).
DROPPED_COLUMNS = ["skills", "benefits", "description_snippet", "scraped_at", "line_no"]

DERIVED_COLUMNS = [
    ("year_month", T.StringType()),
    ("week", T.IntegerType()),
    ("salary_band", T.StringType()),
    ("skills_list", T.ArrayType(T.StringType())),
    ("num_skills", T.IntegerType()),
    ("skills_clean", T.StringType()),
    ("requires_python", T.BooleanType()),
    ("requires_sql", T.BooleanType()),
    ("requires_cloud", T.BooleanType()),
    ("requires_llm", T.BooleanType()),
    ("seniority_rank", T.IntegerType()),
    ("salary_vs_median_pct", T.DoubleType()),
    ("is_high_growth_role", T.BooleanType()),
    ("is_fresh_posting", T.BooleanType()),
    ("hiring_tier", T.StringType()),
]


def _jobs_columns():
    cols = []
    for name, typ in RAW_COLUMNS:
        if name in DROPPED_COLUMNS:
            continue
        if name == "salary_midpoint":
            typ = T.DoubleType()
        elif name == "date_posted":
            typ = T.DateType()
        cols.append((name, typ))
    return cols + DERIVED_COLUMNS


JOBS_COLUMNS = _jobs_columns()
JOBS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in JOBS_COLUMNS])
JOBS_NAMES = [n for n, _ in JOBS_COLUMNS]

PAIRS_COLUMNS = [
    ("job_id", T.StringType()),
    ("skill", T.StringType()),
    ("role_category", T.StringType()),
    ("seniority", T.StringType()),
    ("salary_midpoint", T.DoubleType()),
    ("remote_type", T.StringType()),
    ("company_tier", T.StringType()),
    ("date_posted", T.DateType()),
    ("is_high_growth_role", T.BooleanType()),
]
PAIRS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PAIRS_COLUMNS])
PAIRS_NAMES = [n for n, _ in PAIRS_COLUMNS]

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), True),
    T.StructField("job_id", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
])

BOARD_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("html", T.StringType(), True),
])

CARD_COLUMNS = [
    ("job_id", T.StringType()),
    ("page_id", T.LongType()),
    ("card_index", T.IntegerType()),
    ("title", T.StringType()),
    ("company", T.StringType()),
    ("location", T.StringType()),
    ("salary_raw", T.StringType()),
    ("scraped_at", T.StringType()),
]
CARD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CARD_COLUMNS])
CARD_NAMES = [n for n, _ in CARD_COLUMNS]

SKILL_ALIASES_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType(), True),
    T.StructField("canonical", T.StringType(), True),
])
BLOCKED_SKILLS_SCHEMA = T.StructType([T.StructField("term", T.StringType(), True)])


def string_columns(schema: T.StructType) -> list:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]

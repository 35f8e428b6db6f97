"""The per-row cleaning steps. All are narrow (no shuffle) projections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import rules
from hirelens.functions import dates, salary, skills
from hirelens.functions.text import clean_text


def normalize_strings(df: DataFrame, empty_tokens=rules.EMPTY_TOKENS) -> DataFrame:
    """Strip Unicode white space from every string column; ``'nan'``,
    ``'None'`` and empty text become null. Idempotent."""
    return df.select(*[
        clean_text(F.col(f.name), empty_tokens).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def remote_type_expr(col, mapping=None):
    mapping = rules.REMOTE_TYPE_MAP if mapping is None else mapping
    args = []
    for k in sorted(mapping):
        args += [F.lit(k), F.lit(mapping[k])]
    return F.coalesce(F.try_element_at(F.create_map(*args), F.lower(col)), col)


def normalize_remote_type(df: DataFrame, mapping=None) -> DataFrame:
    """Map work-mode spellings (whole value, any case) to Remote, Hybrid or
    On-site; unknown spellings pass through unchanged."""
    if "remote_type" not in df.columns:
        return df
    return df.withColumn("remote_type", remote_type_expr(F.col("remote_type"), mapping))


def parse_posting_dates(df: DataFrame) -> DataFrame:
    """``date_posted`` to a date (null unless a valid ``yyyy-MM-dd``), plus
    ``year_month`` and the ISO week number (no year)."""
    if "date_posted" not in df.columns:
        return df
    d = dates.parse_iso_date(F.col("date_posted"))
    return (df.withColumn("date_posted", d)
              .withColumn("year_month", dates.year_month(F.col("date_posted")))
              .withColumn("week", F.weekofyear(F.col("date_posted")).cast("int")))


def clean_salary(df: DataFrame, bounds=rules.SALARY_BOUNDS, bands=rules.SALARY_BANDS) -> DataFrame:
    """Salary text to an annual number (hourly rates scaled, outliers nulled,
    row kept) and its band. ``salary_min``/``salary_max`` are not touched."""
    if "salary_midpoint" not in df.columns:
        return df
    return (df.withColumn("salary_midpoint", salary.clean_midpoint(F.col("salary_midpoint"), bounds))
              .withColumn("salary_band", salary.salary_band(F.col("salary_midpoint"), bands)))


def skill_columns(list_col):
    """The derived skill columns of a canonical skill list."""
    return [
        F.size(list_col).cast("int").alias("num_skills"),
        F.array_join(list_col, "|").alias("skills_clean"),
        skills.has_any(list_col, rules.PYTHON_SKILLS).alias("requires_python"),
        skills.has_any(list_col, rules.SQL_SKILLS).alias("requires_sql"),
        skills.has_any(list_col, rules.CLOUD_SKILLS).alias("requires_cloud"),
        skills.has_any(list_col, rules.LLM_SKILLS).alias("requires_llm"),
    ]


def normalize_skills(df: DataFrame, skill_rules: skills.SkillRules | skills.RuleTables) -> DataFrame:
    """Raw skill text to ``skills_list`` (sorted, distinct canonical names),
    ``num_skills``, ``skills_clean`` and the four requirement flags."""
    if "skills" not in df.columns:
        return df
    if isinstance(skill_rules, skills.RuleTables):
        return normalize_skills_by_join(df, skill_rules.aliases, skill_rules.blocked)
    with_list = df.withColumn("skills_list", skills.skill_list(F.col("skills"), skill_rules))
    return with_list.select("*", *skill_columns(F.col("skills_list")))


def normalize_skills_by_join(df: DataFrame, aliases: DataFrame, blocked: DataFrame,
                             key: str = "line_no") -> DataFrame:
    """Same result as ``normalize_skills`` for rule tables too large to embed:
    pieces are exploded, joined to the rule tables and regrouped by ``key``."""
    from hirelens.functions.text import title_case

    pieces = (df.select(key, F.explode(skills.skill_pieces(F.col("skills"))).alias("piece"))
                .join(blocked.select(F.col("term").alias("piece")), "piece", "left_anti")
                .join(aliases.select(F.col("alias").alias("piece"), "canonical"), "piece", "left"))
    names = (pieces.select(key, F.coalesce("canonical", title_case(F.col("piece"))).alias("name"))
                   .where(F.length("name") >= F.lit(rules.MIN_SKILL_LENGTH))
                   .groupBy(key).agg(F.array_sort(F.collect_set("name")).alias("skills_list")))
    joined = df.join(names, key, "left").withColumn(
        "skills_list", F.coalesce(F.col("skills_list"), F.array().cast("array<string>")))
    return joined.select("*", *skill_columns(F.col("skills_list")))

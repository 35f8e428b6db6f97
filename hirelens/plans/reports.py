"""The cleaning report and the insight report.

Both are built from small aggregates (per-step counts, per-column null
counts, the analyses' outputs); rows of the cleaned tables never reach the
driver."""

import datetime as _dt
import json

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import rules
from hirelens.operators import audit, insights
from hirelens.plans.storage import small_frame
from hirelens.schemas import JOBS_NAMES, POSTING_NAMES

STEP_TYPE = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()), T.StructField("rows_removed", T.LongType()),
    T.StructField("pct_removed", T.DoubleType()), T.StructField("detail", T.StringType()),
])


def cleaning_report(raw: DataFrame, checked: DataFrame, jobs: DataFrame, input_file: str,
                    run_at: str = None) -> DataFrame:
    """One row: run time, input, funnel steps, raw and final shapes, null counts."""
    run_at = run_at or _dt.datetime.now().isoformat()
    funnel = audit.cleaning_funnel(raw, checked)
    ordered = funnel.withColumn("ord", F.when(F.col("step") == "deduplication", 1).otherwise(2))
    steps = ordered.agg(F.transform(
        F.sort_array(F.collect_list(F.struct("ord", "step", "rows_before", "rows_after", "rows_removed",
                                             "pct_removed", "detail"))),
        lambda s: s.dropFields("ord")).alias("steps"))
    raw_n = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    final_n = jobs.agg(F.count(F.lit(1)).alias("final_rows"))
    nulls = audit.null_summary(jobs)
    x = steps.crossJoin(raw_n).crossJoin(final_n).crossJoin(nulls)
    return x.select(
        F.lit(run_at).alias("run_at"), F.lit(str(input_file)).alias("input_file"),
        F.col("steps").cast(T.ArrayType(STEP_TYPE)).alias("steps"),
        F.struct(F.col("raw_rows").cast("bigint").alias("rows"), F.lit(len(POSTING_NAMES)).alias("cols"))
        .alias("raw_shape"),
        F.struct(F.col("final_rows").cast("bigint").alias("rows"), F.lit(len(JOBS_NAMES)).alias("cols"))
        .alias("final_shape"),
        F.coalesce(F.col("null_summary"), F.create_map().cast("map<string,bigint>")).alias("null_summary"),
    )


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as one JSON document (a single part file)."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


# Insight report -------------------------------------------------------------

TITLES = {
    "role_growth": "Role Growth Index (Last 30 Days vs Prior Period)",
    "skill_salary_premium": "Top Skills by Salary Premium vs Market Median",
    "remote_trend": "Remote Work Share Over Time (%)",
    "salary_by_tier": "Median Salary by Company Tier",
    "top_skills": "Top 25 In-Demand Skills (All Roles)",
    "skills_by_role": "Top Skills by Role Category",
    "salary_seniority": "Salary Distribution by Seniority Level",
    "remote_salary_gap": "Remote vs On-site Salary Gap by Role",
    "salary_range_width": "Salary Range Width by Role (P10–P90)",
    "llm_cooccurrence": "Skills Most Paired with AI/LLM Technologies",
    "hiring_velocity": "Weekly Hiring Velocity by Role",
    "location_salary": "Median Salary by Location",
}
REPORT_KEYS = tuple(TITLES)

SUMMARY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("insight", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("data_rows", T.LongType()), T.StructField("total_jobs_analyzed", T.LongType()),
])


def _money(c: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(F.rint(c), 0))


def _top_row(df: DataFrame, order) -> DataFrame:
    return df.orderBy(*order).limit(1)


def _finite(df: DataFrame) -> DataFrame:
    """Non-finite doubles become null so the JSON never holds NaN."""
    return df.select(*[
        F.when(F.isnan(F.col(f.name)) | (F.abs(F.col(f.name)) == F.lit(float("inf"))), F.lit(None))
         .otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])


def _analyses(jobs: DataFrame, pairs: DataFrame, once):
    """For each report key, a builder returning (table, extras {name: DataFrame},
    headline DataFrame of one ``insight`` column). Builders are separate so that
    one analysis that cannot be planned does not stop the others. ``once`` keeps
    a small table, so that its headline and extras do not compute it again."""
    out = {}

    def build_role_growth():
        t = once(insights.role_growth(jobs))
        top = _top_row(t, [F.col("growth_index").desc(), F.col("role")])
        return (t.orderBy(F.col("growth_index").desc(), "role"), {}, top.select(F.format_string(
            "%s leads recent hiring: its share of postings from the last 30 days is %+.0f%% against the earlier period.",
            "role", "growth_index").alias("insight")))
    out["role_growth"] = build_role_growth

    def build_skill_salary_premium():
        t = once(insights.skill_salary_premium(jobs, pairs))
        return (t.orderBy("rank"), {"market_median": insights.market_median(jobs)},
                                       t.where(F.col("rank") == 1).select(F.format_string(
                                           "%s postings pay the largest premium, with a median %.1f%% above the "
                                           "market median.", "skill", "salary_premium_pct").alias("insight")))
    out["skill_salary_premium"] = build_skill_salary_premium

    def build_remote_trend():
        trend = once(insights.remote_trend(jobs))
        ch = insights.remote_share_change(trend)
        return (trend.orderBy("year_month"), {"change": ch}, ch.where(F.col("first_month").isNotNull())
                               .select(F.format_string(
                                   "The remote share moved by %+.1f points, from %.1f%% in %s to %.1f%% in %s.",
                                   "change_pp", "first_remote_pct", "first_month", "last_remote_pct", "last_month")
                                   .alias("insight")))
    out["remote_trend"] = build_remote_trend

    def build_salary_by_tier():
        t = insights.salary_by_tier(jobs)
        overall = once(insights.salary_by_tier_overall(jobs))
        hi = overall.agg(F.max_by("company_tier", "median_salary").alias("hi_t"), F.max("median_salary").alias("hi"),
                         F.min_by("company_tier", "median_salary").alias("lo_t"), F.min("median_salary").alias("lo"))
        return (t.orderBy("company_tier", "role_category"),
                                 {"overall_by_tier": overall.orderBy(F.col("median_salary").desc())},
                                 hi.where(F.col("hi").isNotNull()).select(F.concat(
                                     F.col("hi_t"), F.lit(" employers pay the highest median salary ("), _money(F.col("hi")),
                                     F.lit("), against "), _money(F.col("lo")), F.lit(" at "), F.col("lo_t"),
                                     F.lit(" employers.")).alias("insight")))
    out["salary_by_tier"] = build_salary_by_tier

    def build_top_skills():
        t = once(insights.top_skills(jobs, pairs))
        h = t.agg(F.sort_array(F.collect_list(F.struct("rank", "skill"))).alias("l"))
        return (t.orderBy("rank"), {}, h.where(F.size("l") >= 3).select(F.format_string(
            "%s, %s and %s are listed on the most postings.",
            F.col("l")[0]["skill"], F.col("l")[1]["skill"], F.col("l")[2]["skill"]).alias("insight")))
    out["top_skills"] = build_top_skills

    def build_skills_by_role():
        t = once(insights.skills_by_role(pairs))
        firsts = t.where(F.col("rank") == 1).groupBy("skill").agg(F.count(F.lit(1)).alias("roles"))
        roles = t.agg(F.count_distinct("role_category").alias("m"))
        h = _top_row(firsts, [F.col("roles").desc(), "skill"]).crossJoin(roles)
        return (t.orderBy("role_category", "rank"), {}, h.select(F.format_string(
            "%s is the most listed skill in %d of %d roles.", "skill", "roles", "m").alias("insight")))
    out["skills_by_role"] = build_skills_by_role

    def build_salary_seniority():
        t = once(insights.salary_by_seniority(jobs))
        ratio = insights.seniority_pay_ratio(t)
        return (t.orderBy("level_order"), {"pay_ratio": ratio},
                                   ratio.where(F.col("ratio").isNotNull()).select(F.concat(
                                       F.lit("The Principal median salary is "),
                                       F.format_number(F.col("ratio"), 1), F.lit(" times the Entry Level median ("),
                                       _money(F.col("principal_median")), F.lit(" against "),
                                       _money(F.col("entry_median")), F.lit(").")).alias("insight")))
    out["salary_seniority"] = build_salary_seniority

    def build_remote_salary_gap():
        t = insights.remote_salary_gap(jobs)
        overall = once(insights.remote_salary_overall(jobs))
        gap = insights.remote_gap_pct(overall)
        return (t.orderBy("remote_type", "role_category"),
                                    {"overall": overall.orderBy("remote_type"), "gap": gap},
                                    gap.where(F.col("onsite_median") > 0).select(F.concat(
                                        F.lit("The remote median salary differs from the on-site median by "),
                                        F.format_string("%+.1f%%", "gap_pct"), F.lit(" ("), _money(F.col("remote_median")),
                                        F.lit(" against "), _money(F.col("onsite_median")), F.lit(").")).alias("insight")))
    out["remote_salary_gap"] = build_remote_salary_gap

    def build_salary_range_width():
        t = once(insights.salary_range_width(jobs))
        top = _top_row(t, [F.col("range_width").desc(), "role_category"])
        return (t.orderBy(F.col("range_width").desc(), "role_category"), {}, top.select(F.concat(
            F.col("role_category"), F.lit(" has the widest spread between the 10th and 90th salary percentiles ("),
            _money(F.col("range_width")), F.lit(").")).alias("insight")))
    out["salary_range_width"] = build_salary_range_width

    def build_llm_cooccurrence():
        t = once(insights.skill_cooccurrence(jobs))
        top = t.where(F.col("rank") == 1)
        return (t.orderBy("rank"), {}, top.select(F.format_string(
            "%s is listed on %.1f%% of postings that ask for an AI or LLM skill.", "skill", "pct_of_llm_jobs")
            .alias("insight")))
    out["llm_cooccurrence"] = build_llm_cooccurrence

    def build_hiring_velocity():
        t = insights.hiring_velocity(jobs)
        weekly = once(insights.weekly_totals(jobs))
        trend_w = insights.recent_velocity_trend(weekly)
        return (t.orderBy("week_start", "role_category"),
                                  {"weekly_total": weekly.orderBy("week_start"), "recent_trend": trend_w},
                                  trend_w.where(F.col("recent_wow_change_pct").isNotNull()).select(F.format_string(
                                      "Weekly postings changed by %+.1f%% on average over the last %d observed weeks.",
                                      "recent_wow_change_pct", "weeks_used").alias("insight")))
    out["hiring_velocity"] = build_hiring_velocity

    def build_location_salary():
        t = once(insights.location_salary(jobs))
        top = _top_row(t, [F.col("median_salary").desc(), "location"])
        return (t.orderBy(F.col("median_salary").desc(), "location"), {}, top.select(F.concat(
            F.col("location"), F.lit(" has the highest median salary, "), _money(F.col("median_salary")),
            F.lit(", over "), F.col("count").cast("string"), F.lit(" postings.")).alias("insight")))
    out["location_salary"] = build_location_salary

    return out

def _json_rows(df: DataFrame, key: str, part: str) -> DataFrame:
    """One row (key, part, JSON array of the small table's rows)."""
    return _finite(df).agg(F.to_json(F.collect_list(F.struct(*df.columns)), {"ignoreNullFields": "false"}).alias("j")).select(
        F.lit(key).alias("key"), F.lit(part).alias("part"), F.coalesce("j", F.lit("[]")).alias("j"))


def _parts(key: str, built) -> DataFrame:
    table, extras, headline = built
    parts = [_json_rows(table, key, "data"),
             headline.limit(1).select(F.lit(key).alias("key"), F.lit("insight").alias("part"),
                                      F.col("insight").alias("j"))]
    parts += [_json_rows(extra, key, f"extra:{name}") for name, extra in extras.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _collect_parts(frames):
    rows = {}
    for r in frames.collect():
        rows.setdefault(r["key"], {})[r["part"]] = r["j"]
    return rows


def insight_report(spark: SparkSession, jobs: DataFrame, pairs: DataFrame):
    """Run the twelve analyses. Returns (summary DataFrame, report document text).

    All parts are gathered in one Spark job; if that job fails, each
    analysis is run on its own so that one failure records its error and the
    others go on. Only the small analysis outputs reach the driver."""
    kept = []

    def once(table: DataFrame) -> DataFrame:
        kept.append(table.persist(StorageLevel.MEMORY_AND_DISK))
        return table

    try:
        return _insight_report(spark, jobs, _analyses(jobs, pairs, once))
    finally:
        for table in kept:
            table.unpersist()


def _insight_report(spark: SparkSession, jobs: DataFrame, builders: dict):
    total = jobs.count()
    errors = {}
    frames = {}
    for key in REPORT_KEYS:
        try:
            frames[key] = _parts(key, builders[key]())
        except Exception as exc:
            errors[key] = str(exc)
    results = {}
    if frames:
        union = None
        for f in frames.values():
            union = f if union is None else union.unionByName(f)
        try:
            results = _collect_parts(union)
        except Exception:
            for key, f in frames.items():
                try:
                    results.update(_collect_parts(f))
                except Exception as exc:
                    errors[key] = str(exc)
    summary, doc = [], {}
    for key in REPORT_KEYS:
        if key in errors or key not in results:
            msg = errors.get(key, "no result")
            doc[key] = {"title": TITLES[key], "error": msg}
            summary.append((key, TITLES[key], None, msg, None, total))
            continue
        got = results[key]
        data = json.loads(got.get("data") or "[]")
        entry = {"title": TITLES[key], "insight": got.get("insight"), "data": data}
        for part, text in got.items():
            if part.startswith("extra:"):
                entry[part[len("extra:"):]] = json.loads(text)
        doc[key] = entry
        summary.append((key, TITLES[key], got.get("insight"), None, len(data), total))
    report = {"generated_at": _dt.datetime.now().isoformat(), "total_jobs_analyzed": total, "insights": doc}
    return small_frame(spark, summary, SUMMARY_SCHEMA), json.dumps(report, indent=2, allow_nan=False)


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write one text document to ``path`` (a folder with one part file)."""
    small_frame(spark, [(text,)], T.StructType([T.StructField("value", T.StringType())])).write.mode(
        "overwrite").text(path)

"""Batch jobs over the stored tables of one folder.

Each function takes a SparkSession and the folder holding the tables
(``raw_postings``, ``skill_aliases``, ``blocked_skills``, ``board_pages`` as
``<name>.parquet``) and returns the job's result as a DataFrame. Jobs that
analyse cleaned postings run the cleaning first with the default ``as_of``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import rules
from hirelens.functions import skills as skill_fns
from hirelens.operators import (approx, audit, cards, cleaning, coverage, dedup, demand, drivers, features, groups, history,
                                insights, learn, market, pay, reposts, similarity, skill_sets, validation)
from hirelens.operators.skills_table import explode_skills
from hirelens.plans import editions, incremental, reports, run
from hirelens.plans.clean import CleanResult, clean_postings
from hirelens.plans.storage import CheckpointDirUnset, materialize, new_table_path
from hirelens.schemas import PAIRS_SCHEMA, RAW_SCHEMA
from hirelens.sources import export, pages, tables
from hirelens.streaming import aggregates as streaming_aggregates
from hirelens.streaming import bursts as streaming_bursts
from hirelens.streaming import cards as streaming_cards
from hirelens.streaming import postings as streaming_postings


def cleaned(spark: SparkSession, base_dir: str, as_of=rules.DEFAULT_AS_OF) -> CleanResult:
    """Run the cleaning job over the folder's raw postings."""
    return clean_postings(tables.raw_postings(spark, base_dir), tables.skill_aliases(spark, base_dir),
                          tables.blocked_skills(spark, base_dir), as_of=as_of)


def _normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.normalize_strings(dedup.dedup_postings(tables.raw_postings(spark, base_dir)))


# Reading and the single cleaning steps ---------------------------------------

def read_raw_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.raw_postings(spark, base_dir)


def dedup_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup.dedup_postings(tables.raw_postings(spark, base_dir))


def normalize_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _normalized(spark, base_dir)


def normalize_remote_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.normalize_remote_type(_normalized(spark, base_dir)).select("line_no", "remote_type")


def parse_posting_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    out = cleaning.parse_posting_dates(_normalized(spark, base_dir))
    return out.select("line_no", "date_posted", "year_month", "week")


def clean_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_salary(_normalized(spark, base_dir)).select("line_no", "salary_midpoint", "salary_band")


def normalize_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    skill_rules = skill_fns.load_skill_rules(tables.skill_aliases(spark, base_dir), tables.blocked_skills(spark, base_dir))
    out = cleaning.normalize_skills(_normalized(spark, base_dir), skill_rules)
    return out.select("line_no", "skills_list", "num_skills", "skills_clean", "requires_python",
                      "requires_sql", "requires_cloud", "requires_llm")


def quarantine_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set-aside lines, written to a new folder and read back."""
    out = _scratch(spark, "quarantine")
    cleaned(spark, base_dir).quarantine.write.parquet(out)
    return spark.read.parquet(out)


def _passing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    res = cleaned(spark, base_dir)
    return validation.passing(res.checked.drop("salary_parsed"))


def posting_features(spark: SparkSession, base_dir: str) -> DataFrame:
    out = features.posting_features(_passing_lines(spark, base_dir))
    return out.select("line_no", "job_id", "seniority_rank", "is_high_growth_role", "is_fresh_posting",
                      "hiring_tier")


def salary_vs_role_median(spark: SparkSession, base_dir: str) -> DataFrame:
    out = features.with_role_median(_passing_lines(spark, base_dir))
    return out.select("line_no", "job_id", "role_category", "salary_midpoint", "role_median",
                      "salary_vs_median_pct")


def clean_postings_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned table; the pairs, the set-aside lines and the cleaning report are written beside it."""
    res, out = cleaned(spark, base_dir), _scratch(spark, "clean-postings")
    export.write_clean_postings(res.jobs, f"{out}/jobs")
    export.write_skill_pairs(res.pairs, f"{out}/pairs")
    res.quarantine.write.parquet(f"{out}/quarantine")
    jobs, _ = run.read_clean_tables(spark, f"{out}/jobs", f"{out}/pairs")
    reports.write_json_report(reports.cleaning_report(res.raw, res.checked, jobs, tables.table_path(base_dir, "raw_postings")),
                              f"{out}/cleaning_report")
    return jobs


def explode_skills_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The posting-skill pairs, written to a new folder and read back."""
    out = _scratch(spark, "skill-pairs")
    export.write_skill_pairs(explode_skills(cleaned(spark, base_dir).jobs), out)
    return export.read_clean_table(spark, out, PAIRS_SCHEMA)


# Audits ----------------------------------------------------------------------

def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir).funnel()


def cleaning_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir).rule_counts()


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.null_profile(cleaned(spark, base_dir).jobs)


def source_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    res = cleaned(spark, base_dir)
    return audit.source_quality(res.raw, res.checked)


def repost_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.repost_counts(tables.raw_postings(spark, base_dir))


def duplicate_content_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.duplicate_content_groups(tables.raw_postings(spark, base_dir))


def skill_alias_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.skill_alias_coverage(tables.raw_postings(spark, base_dir), tables.skill_aliases(spark, base_dir),
                                      tables.blocked_skills(spark, base_dir))


def collection_run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    skill_rules = skill_fns.load_skill_rules(tables.skill_aliases(spark, base_dir), tables.blocked_skills(spark, base_dir))
    return audit.collection_run_health(tables.raw_postings(spark, base_dir), skill_rules)


# Analyses --------------------------------------------------------------------

def role_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.role_growth(cleaned(spark, base_dir).jobs)


def skill_salary_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    res = cleaned(spark, base_dir)
    return insights.skill_salary_premium(res.jobs, res.pairs)


def market_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.market_median(cleaned(spark, base_dir).jobs)


def remote_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.remote_trend(cleaned(spark, base_dir).jobs)


def remote_share_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.remote_share_change(insights.remote_trend(cleaned(spark, base_dir).jobs))


def salary_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.salary_by_tier(cleaned(spark, base_dir).jobs)


def salary_by_tier_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.salary_by_tier_overall(cleaned(spark, base_dir).jobs)


def top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    res = cleaned(spark, base_dir)
    return insights.top_skills(res.jobs, res.pairs)


def skills_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.skills_by_role(cleaned(spark, base_dir).pairs)


def salary_by_seniority(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.salary_by_seniority(cleaned(spark, base_dir).jobs)


def seniority_pay_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.seniority_pay_ratio(insights.salary_by_seniority(cleaned(spark, base_dir).jobs))


def remote_salary_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.remote_salary_gap(cleaned(spark, base_dir).jobs)


def remote_salary_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.remote_salary_overall(cleaned(spark, base_dir).jobs)


def remote_gap_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.remote_gap_pct(insights.remote_salary_overall(cleaned(spark, base_dir).jobs))


def salary_range_width(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.salary_range_width(cleaned(spark, base_dir).jobs)


def skill_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.skill_cooccurrence(cleaned(spark, base_dir).jobs)


def hiring_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.hiring_velocity(cleaned(spark, base_dir).jobs)


def weekly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.weekly_totals(cleaned(spark, base_dir).jobs)


def recent_velocity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.recent_velocity_trend(insights.weekly_totals(cleaned(spark, base_dir).jobs))


def location_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.location_salary(cleaned(spark, base_dir).jobs)


# Further market views ---------------------------------------------------------

def skill_monthly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.skill_monthly_share(cleaned(spark, base_dir).jobs)


def skill_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.skill_pair_counts(cleaned(spark, base_dir).jobs)


def salary_by_skill_seniority(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.salary_by_skill_seniority(cleaned(spark, base_dir).pairs)


def employer_posting_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.employer_posting_volume(cleaned(spark, base_dir).jobs)


def salary_band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.salary_band_distribution(cleaned(spark, base_dir).jobs)


def remote_share_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.remote_share_by_location(cleaned(spark, base_dir).jobs)


def skill_salary_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    res = cleaned(spark, base_dir)
    return market.skill_salary_trend(res.jobs, res.pairs)


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.dashboard_kpis(cleaned(spark, base_dir).jobs)


def salary_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return drivers.salary_drivers(cleaned(spark, base_dir).jobs)


def posting_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.posting_versions(tables.raw_postings(spark, base_dir))


def employer_pay_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.employer_pay_rank(cleaned(spark, base_dir).jobs)


def pay_at_posting(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.pay_at_posting(cleaned(spark, base_dir).jobs)


def pay_transparency(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.pay_transparency(cleaned(spark, base_dir).jobs)


def posting_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.posting_lifetime(tables.raw_postings(spark, base_dir))


def skill_demand_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.skill_demand_breaks(cleaned(spark, base_dir).jobs)


def posting_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.posting_seasonality(cleaned(spark, base_dir).jobs)


def skill_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    return skill_sets.skill_bundles(cleaned(spark, base_dir).jobs)


def related_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return skill_sets.related_skills(cleaned(spark, base_dir).jobs)


def reposts_under_new_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return reposts.reposts_under_new_ids(_normalized(spark, base_dir))


# Job cards from stored result pages --------------------------------------------

def extract_job_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.extract_job_cards(tables.board_pages(spark, base_dir))


def card_salary_midpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    return cards.card_salary_midpoint(pages.extract_job_cards(tables.board_pages(spark, base_dir)))


def dedup_job_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return cards.dedup_job_cards(pages.extract_cards_with_time(tables.board_pages(spark, base_dir)))


def card_posting_match(spark: SparkSession, base_dir: str, report: str = None) -> DataFrame:
    """Every card with the postings that say the same; the share of matched cards is written to ``report``, by default a new folder."""
    found = coverage.match_cards(pages.extract_job_cards(tables.board_pages(spark, base_dir)), cleaned(spark, base_dir).jobs)
    found = materialize(found.select("page_id", "card_index", "postings", "job_id"), "matched-cards")
    reports.write_json_report(coverage.card_coverage(found), report or _scratch(spark, "card-coverage"))
    return found


def combined_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings and uncovered cards in one table, written to a new folder and read back."""
    cards_seen, out = pages.extract_cards_with_time(tables.board_pages(spark, base_dir)), _scratch(spark, "combined-postings")
    coverage.combined_postings(cleaned(spark, base_dir).jobs, cards_seen).write.parquet(out)
    return spark.read.parquet(out)


# Reports, export and the end-to-end run ---------------------------------------

def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    res = cleaned(spark, base_dir)
    report = reports.cleaning_report(res.raw, res.checked, res.jobs, tables.table_path(base_dir, "raw_postings"))
    report = materialize(report, "cleaning-audit")
    reports.write_json_report(report, _scratch(spark, "cleaning-report"))
    return report


def insight_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of the twelve analyses over the written tables; the JSON document is written to a new folder."""
    res, out = cleaned(spark, base_dir), _scratch(spark, "insight-report")
    export.write_clean_postings(res.jobs, f"{out}/jobs")
    export.write_skill_pairs(res.pairs, f"{out}/pairs")
    summary, document = reports.insight_report(spark, *run.read_clean_tables(spark, f"{out}/jobs", f"{out}/pairs"))
    reports.write_text(spark, document, f"{out}/insight_report")
    return summary


def monthly_report_editions(spark: SparkSession, base_dir: str) -> DataFrame:
    return editions.monthly_editions(tables.raw_postings(spark, base_dir), tables.skill_aliases(spark, base_dir),
                                     tables.blocked_skills(spark, base_dir), _scratch(spark, "report-editions"))


def _scratch(spark: SparkSession, name: str) -> str:
    path = new_table_path(spark, name)
    if path is None:
        raise CheckpointDirUnset("set spark.checkpoint.dir to a shared folder for job outputs")
    return path


def export_raw_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = spark.read.schema(RAW_SCHEMA).parquet(tables.table_path(base_dir, "raw_postings"))
    return export.export_raw_csv(spark, stored, _scratch(spark, "raw-export"))


def end_to_end_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return run.end_to_end_run(spark, tables.raw_postings(spark, base_dir), tables.skill_aliases(spark, base_dir),
                              tables.blocked_skills(spark, base_dir), _scratch(spark, "end-to-end"),
                              input_name=tables.table_path(base_dir, "raw_postings"))


# Incremental cleaning -----------------------------------------------------------

# Deliveries the stored runs are split into when a whole table is merged at once.
INCREMENTAL_DELIVERIES = 4


def incremental_clean(spark: SparkSession, base_dir: str, store: str = None) -> DataFrame:
    """Cleaned postings after merging the collection runs that ``store`` does not hold yet.

    Name the same ``store`` folder again to go on after the last merged run;
    without one, a new store is built."""
    raw = tables.raw_postings(spark, base_dir)
    n_runs = raw.select("scraped_at").distinct().count()
    per = max(1, -(-n_runs // INCREMENTAL_DELIVERIES))
    return incremental.incremental_clean(spark, raw, tables.skill_aliases(spark, base_dir),
                                         tables.blocked_skills(spark, base_dir), store or _scratch(spark, "posting-store"),
                                         runs_per_delivery=per)


# Streaming -------------------------------------------------------------------
# Each job takes the folder that holds its state and checkpoint: with the same
# ``store`` it goes on where it stopped, without one it starts anew.

def _stream_store(spark: SparkSession, base_dir: str, store: str = None):
    """The store of the cleaning stream over the folder's raw lines."""
    return streaming_postings.stream_clean_postings(
        spark, tables.table_path(base_dir, "raw_postings"), tables.skill_aliases(spark, base_dir),
        tables.blocked_skills(spark, base_dir), store or _scratch(spark, "posting-stream"))


def stream_dedup_postings(spark: SparkSession, base_dir: str, store: str = None) -> DataFrame:
    return streaming_postings.stream_dedup_postings(spark, tables.table_path(base_dir, "raw_postings"),
                                                    store or _scratch(spark, "dedup-stream"))


def stream_clean_postings(spark: SparkSession, base_dir: str, store: str = None) -> DataFrame:
    return _stream_store(spark, base_dir, store).jobs()


def stream_weekly_postings(spark: SparkSession, base_dir: str, store: str = None) -> DataFrame:
    return streaming_aggregates.stream_weekly_postings(spark, _stream_store(spark, base_dir, store))


def stream_skill_counts(spark: SparkSession, base_dir: str, store: str = None) -> DataFrame:
    return streaming_aggregates.stream_skill_counts(spark, _stream_store(spark, base_dir, store))


def stream_job_cards(spark: SparkSession, base_dir: str, store: str = None) -> DataFrame:
    return streaming_cards.stream_job_cards(spark, tables.table_path(base_dir, "board_pages"),
                                            store or _scratch(spark, "card-stream"))


def stream_hiring_bursts(spark: SparkSession, base_dir: str, store: str = None) -> DataFrame:
    return streaming_bursts.stream_hiring_bursts(spark, tables.table_path(base_dir, "raw_postings"),
                                                 store or _scratch(spark, "burst-stream"))


# Approximate summaries, grouping, similarity and learned jobs ------------------

def approx_salary_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_salary_quantiles(cleaned(spark, base_dir).jobs)


def approx_distinct_employers_per_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_employers_per_skill(cleaned(spark, base_dir).jobs)


def employer_reach_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employers that asked for each skill in any period; the weekly summaries are written once and answer all periods."""
    return approx.employer_reach_by_period(materialize(approx.weekly_employers(cleaned(spark, base_dir).jobs), "weekly-employers"))


def approx_top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_skills(cleaned(spark, base_dir).jobs)


def company_name_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return groups.company_name_groups(tables.raw_postings(spark, base_dir))


def skill_cooccurrence_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return groups.skill_cooccurrence_components(cleaned(spark, base_dir).jobs)


def near_duplicate_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.near_duplicate_postings(_normalized(spark, base_dir))


def role_from_title(spark: SparkSession, base_dir: str) -> DataFrame:
    return learn.role_from_title(cleaned(spark, base_dir).jobs, extract_job_cards(spark, base_dir))


def salary_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return learn.salary_estimate(cleaned(spark, base_dir).jobs)


def quarantine_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.quarantine_reason_counts(cleaned(spark, base_dir).quarantine)

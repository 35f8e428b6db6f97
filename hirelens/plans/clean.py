"""The cleaning job: raw posting lines to cleaned postings, pairs and audit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens import rules
from hirelens.functions import skills as skill_fns
from hirelens.functions.numeric import parse_plain_number
from hirelens.operators import cleaning, dedup, features, validation
from hirelens.operators.skills_table import explode_skills
from hirelens.plans.storage import materialize
from hirelens.schemas import JOBS_NAMES

# Columns kept through validation: the cleaned-table columns plus the feed
# position, the failed rule and the salary number before annualising.
_CHECKED_EXTRA = ["line_no", "reason", "salary_parsed"]


@dataclass
class CleanResult:
    """Outputs of one cleaning run. All are lazy DataFrames over ``checked``."""

    raw: DataFrame
    checked: DataFrame  # deduplicated, standardised, with ``reason``; materialised
    jobs: DataFrame
    pairs: DataFrame
    quarantine: DataFrame

    def funnel(self) -> DataFrame:
        from hirelens.operators.audit import cleaning_funnel
        return cleaning_funnel(self.raw, self.checked)

    def rule_counts(self) -> DataFrame:
        from hirelens.operators.audit import cleaning_rule_counts
        return cleaning_rule_counts(self.checked)


def standardized_lines(lines: DataFrame, skill_rules) -> DataFrame:
    """Deduplicated lines after trimming, work modes, dates, salaries and skills.

    Keeps ``salary_parsed``, the salary number before annualising, for the
    rule audit."""
    out = cleaning.normalize_strings(lines)
    out = out.withColumn("salary_parsed", parse_plain_number(F.col("salary_midpoint")))
    out = cleaning.normalize_remote_type(out)
    out = cleaning.parse_posting_dates(out)
    out = cleaning.clean_salary(out)
    return cleaning.normalize_skills(out, skill_rules)


def finish_jobs(passing: DataFrame) -> DataFrame:
    """Features and role-median comparison on validated rows, in table order."""
    featured = features.posting_features(passing)
    return features.with_role_median(featured).select(*JOBS_NAMES)


def clean_postings(raw: DataFrame, aliases: DataFrame, blocked: DataFrame,
                   as_of=rules.DEFAULT_AS_OF, checkpoint: bool = True) -> CleanResult:
    """Apply the cleaning steps in order: keep-first deduplication on raw
    text, trimming, work modes, dates, salaries, skills, validation, then
    features and the role-median comparison over the rows that survive.

    The validated lines are materialised once (``checkpoint``), so the
    cleaned table, the pairs, the quarantine and every audit reuse them."""
    std = standardized_lines(dedup.dedup_postings(raw), skill_fns.load_skill_rules(aliases, blocked))
    return validated(raw, std, as_of, checkpoint)


def validated(raw: DataFrame, std: DataFrame, as_of=rules.DEFAULT_AS_OF, checkpoint: bool = True) -> CleanResult:
    """The cleaning steps that follow ``standardized_lines``, for the deduplicated lines ``std`` of ``raw``."""
    keep = [c for c in JOBS_NAMES if c in std.columns and c not in ("seniority_rank", "salary_vs_median_pct",
                                                                    "is_high_growth_role", "is_fresh_posting",
                                                                    "hiring_tier")]
    checked = validation.with_reason(std, as_of).select(*keep, *_CHECKED_EXTRA)
    if checkpoint:
        checked = materialize(checked, "validated-lines")
    passing = checked.where(F.col("reason").isNull()).drop(*_CHECKED_EXTRA)
    jobs = finish_jobs(passing)
    return CleanResult(
        raw=raw,
        checked=checked,
        jobs=jobs,
        pairs=explode_skills(jobs),
        quarantine=validation.quarantined(checked),
    )


"""Reference SQL (DuckDB dialect) for the cleaning job.

Used by the tests as an independent statement of what the cleaning
computes, over tables registered under their own names
(``raw_postings``, ``skill_aliases``, ``blocked_skills``).
``CLEANED_TABLES_CTES`` defines ``raw``, ``dedup``, ``normalized``,
``standardized``, ``checked``, ``jobs`` and ``pairs``; the ``*_SQL``
constants select from it.
"""

from hirelens import rules
from hirelens.schemas import JOBS_NAMES, PAIRS_NAMES, RAW_COLUMNS, RAW_NAMES
from pyspark.sql import types as T


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = " || ".join(f"chr({ord(c)})" for c in rules.WHITESPACE)
_NA = ", ".join(_quote(t) for t in rules.NA_TOKENS)
_STRINGS = [n for n, t in RAW_COLUMNS if isinstance(t, T.StringType)]


def _raw_select():
    cols = [f"CASE WHEN {n} IN ({_NA}) THEN NULL ELSE {n} END AS {n}" if n in _STRINGS else n
            for n in RAW_NAMES]
    return ",\n    ".join(cols)


def _normalized_select():
    cols = [f"CASE WHEN trim({n}, {_WS}) IN ('nan', 'None', '') THEN NULL ELSE trim({n}, {_WS}) END AS {n}"
            if n in _STRINGS else n for n in RAW_NAMES]
    return ",\n    ".join(cols)


def remote_case() -> str:
    """The work mode that a spelling in ``remote_type`` stands for."""
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in rules.REMOTE_TYPE_MAP.items())
    return f"coalesce(CASE lower(remote_type) {whens} END, remote_type)"


def _band_case(col):
    whens = " ".join(f"WHEN {col} <= {edge} THEN {_quote(label)}" for edge, label in rules.SALARY_BANDS)
    return f"CASE WHEN {col} > 0 THEN CASE {whens} END END"


def _in_list(values):
    return "[" + ", ".join(_quote(v) for v in values) + "]"


def title_sql(expr: str) -> str:
    """Title case of ``expr``: each run of letters upper then lower case."""
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)'), "
            "lambda x: upper(x[1]) || lower(x[2:])), '')")


_TITLE = title_sql("piece")
WS_SQL = _WS

_SENIORITY = " ".join(f"WHEN {_quote(v)} THEN {i + 1}" for i, v in enumerate(rules.SENIORITY_LEVELS))
_HIRING = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in rules.HIRING_TIER_MAP.items())
_LOW, _HIGH = rules.SALARY_BOUNDS

CLEANED_TABLES_CTES = f"""
raw AS (
  SELECT
    {_raw_select()}
  FROM raw_postings
),
first_by_id AS (
  SELECT min(line_no) AS line_no FROM raw GROUP BY job_id
),
first_by_content AS (
  SELECT min(r.line_no) AS line_no
  FROM raw r JOIN first_by_id f ON r.line_no = f.line_no
  GROUP BY r.title, r.company, r.location, r.date_posted
),
dedup AS (
  SELECT * FROM raw WHERE line_no IN (SELECT line_no FROM first_by_content)
  QUALIFY row_number() OVER (PARTITION BY line_no) = 1
),
normalized AS (
  SELECT
    {_normalized_select()}
  FROM dedup
),
parsed AS (
  SELECT * REPLACE (
      {remote_case()} AS remote_type,
      CASE WHEN regexp_full_match(date_posted, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN try_cast(date_posted AS DATE) END AS date_posted),
    CASE WHEN regexp_full_match(salary_midpoint, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(salary_midpoint AS DOUBLE) END AS salary_parsed
  FROM normalized
),
salaried AS (
  SELECT * EXCLUDE (salary_midpoint, salary_annual),
    CASE WHEN salary_annual >= {_LOW} AND salary_annual <= {_HIGH} THEN salary_annual END AS salary_midpoint
  FROM (SELECT *, CASE WHEN salary_parsed < {rules.HOURLY_BELOW} THEN salary_parsed * {rules.HOURS_PER_YEAR}
                       ELSE salary_parsed END AS salary_annual FROM parsed)
),
pieces AS (
  SELECT line_no, lower(trim(p, {_WS})) AS piece
  FROM (SELECT line_no, unnest(string_split_regex(coalesce(skills, ''), '{rules.SKILL_SEPARATORS}')) AS p FROM salaried)
),
named AS (
  SELECT pc.line_no, coalesce(a.canonical, {_TITLE}) AS name
  FROM pieces pc LEFT JOIN skill_aliases a ON a.alias = pc.piece
  WHERE pc.piece <> '' AND pc.piece NOT IN (SELECT term FROM blocked_skills WHERE term IS NOT NULL)
),
skill_lists AS (
  SELECT line_no, list_sort(list_distinct(list(name))) AS skills_list
  FROM named WHERE length(name) >= {rules.MIN_SKILL_LENGTH} GROUP BY line_no
),
standardized AS (
  SELECT s.*,
    strftime(s.date_posted, '%Y-%m') AS year_month,
    CAST(week(s.date_posted) AS INTEGER) AS week,
    {_band_case('s.salary_midpoint')} AS salary_band,
    coalesce(k.skills_list, CAST([] AS VARCHAR[])) AS skills_list
  FROM salaried s LEFT JOIN skill_lists k ON s.line_no = k.line_no
),
checked AS (
  SELECT *,
    CAST(len(skills_list) AS INTEGER) AS num_skills,
    array_to_string(skills_list, '|') AS skills_clean,
    list_has_any(skills_list, {_in_list(rules.PYTHON_SKILLS)}) AS requires_python,
    list_has_any(skills_list, {_in_list(rules.SQL_SKILLS)}) AS requires_sql,
    list_has_any(skills_list, {_in_list(rules.CLOUD_SKILLS)}) AS requires_cloud,
    list_has_any(skills_list, {_in_list(rules.LLM_SKILLS)}) AS requires_llm,
    CASE WHEN title IS NULL OR company IS NULL OR role_category IS NULL THEN 'missing_field'
         WHEN date_posted IS NULL OR date_posted <= DATE '{rules.DEFAULT_AS_OF}' - INTERVAL {rules.STALE_AFTER_DAYS} DAY
           THEN 'stale_or_undated'
         WHEN len(skills_list) < {rules.MIN_SKILLS_REQUIRED} THEN 'no_skills' END AS reason
  FROM standardized
),
featured AS (
  SELECT *,
    CAST(coalesce(CASE seniority {_SENIORITY} END, {rules.DEFAULT_SENIORITY_RANK}) AS INTEGER) AS seniority_rank,
    coalesce(growth_trend IN {tuple(rules.HIGH_GROWTH_TRENDS)}, false) AS is_high_growth_role,
    coalesce(days_since_posted <= {rules.FRESH_POSTING_DAYS}, false) AS is_fresh_posting,
    coalesce(CASE company_tier {_HIRING} END, '{rules.OTHER_HIRING_TIER}') AS hiring_tier,
    median(salary_midpoint) OVER (PARTITION BY role_category) AS role_median
  FROM checked WHERE reason IS NULL
),
jobs_with_median AS (
  SELECT *,
    round_even((salary_midpoint - role_median) / role_median * 100 * 10, 0) / 10 AS salary_vs_median_pct
  FROM featured
),
jobs AS (
  SELECT {", ".join(JOBS_NAMES)} FROM jobs_with_median
),
pairs AS (
  SELECT {", ".join(n if n != "skill" else "unnest(skills_list) AS skill" for n in PAIRS_NAMES)} FROM jobs
)
"""


def with_cleaned(select_sql: str) -> str:
    """A full statement: the cleaning CTEs followed by ``select_sql``."""
    return "WITH " + CLEANED_TABLES_CTES + select_sql


CLEAN_POSTINGS_SQL = with_cleaned("SELECT * FROM jobs")
EXPLODE_SKILLS_SQL = with_cleaned("SELECT * FROM pairs")
DEDUP_POSTINGS_SQL = with_cleaned("SELECT * FROM dedup")
NORMALIZE_STRINGS_SQL = with_cleaned("SELECT * FROM normalized")
NORMALIZE_REMOTE_TYPE_SQL = with_cleaned("SELECT line_no, remote_type FROM parsed")
PARSE_POSTING_DATES_SQL = with_cleaned("SELECT line_no, date_posted, year_month, week FROM standardized")
CLEAN_SALARY_SQL = with_cleaned("SELECT line_no, salary_midpoint, salary_band FROM standardized")
NORMALIZE_SKILLS_SQL = with_cleaned(
    "SELECT line_no, skills_list, num_skills, skills_clean, requires_python, requires_sql, requires_cloud, "
    "requires_llm FROM checked")
QUARANTINE_INVALID_SQL = with_cleaned("SELECT line_no, job_id, reason FROM checked WHERE reason IS NOT NULL")
POSTING_FEATURES_SQL = with_cleaned(
    "SELECT line_no, job_id, seniority_rank, is_high_growth_role, is_fresh_posting, hiring_tier FROM featured")
SALARY_VS_ROLE_MEDIAN_SQL = with_cleaned(
    "SELECT line_no, job_id, role_category, salary_midpoint, role_median, salary_vs_median_pct "
    "FROM jobs_with_median")
READ_RAW_POSTINGS_SQL = with_cleaned("SELECT * FROM raw")

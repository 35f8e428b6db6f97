"""Reference SQL (DuckDB dialect) for the export and the end-to-end run."""

from hirelens.plans.clean_sql import with_cleaned
from hirelens.schemas import RAW_COLUMNS
from pyspark.sql import types as T

# The export read back: every column as stored, empty text as null.
EXPORT_RAW_CSV_SQL = "SELECT " + ", ".join(
    f"nullif({n}, '') AS {n}" if isinstance(t, T.StringType) else n for n, t in RAW_COLUMNS) + " FROM raw_postings"

# Rows written by one run: the cleaned tables, one cleaning report, twelve analyses.
END_TO_END_RUN_SQL = with_cleaned("""
SELECT 'jobs' AS output, count(*) AS rows FROM jobs
UNION ALL SELECT 'pairs', count(*) FROM pairs
UNION ALL SELECT 'cleaning_report', 1
UNION ALL SELECT 'insight_report', 12""")

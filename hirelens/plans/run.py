"""The end-to-end run: raw lines to cleaned tables and both reports.

Outputs of a run are written under ``<out>/runs/<run id>/``. Only when every
stage has succeeded is the run recorded in ``<out>/published/<run id>`` —
readers take the latest published run, so a failed run leaves nothing that
counts as written. The analyses read the tables this run wrote."""

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import rules
from hirelens.plans import reports
from hirelens.plans.clean import clean_postings
from hirelens.plans.storage import small_frame
from hirelens.schemas import JOBS_SCHEMA, PAIRS_SCHEMA
from hirelens.sources import export

RESULT_SCHEMA = T.StructType([T.StructField("output", T.StringType()), T.StructField("rows", T.LongType())])


def read_clean_tables(spark: SparkSession, jobs_path: str, pairs_path: str, fmt: str = "parquet"):
    """Stored cleaned postings and pairs, with declared schemas."""
    return (export.read_clean_table(spark, jobs_path, JOBS_SCHEMA, fmt),
            export.read_clean_table(spark, pairs_path, PAIRS_SCHEMA, fmt))


def end_to_end_run(spark: SparkSession, raw: DataFrame, aliases: DataFrame, blocked: DataFrame, out_dir: str,
                   input_name: str = "raw_postings", as_of=rules.DEFAULT_AS_OF, fmt: str = "parquet") -> DataFrame:
    """Clean, write both tables (Parquet, or CSV with lists joined by '|')
    and the cleaning report, analyse the written tables, write the insight
    report, then publish the run."""
    run_id = _dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    base = f"{out_dir.rstrip('/')}/runs/{run_id}"
    res = clean_postings(raw, aliases, blocked, as_of=as_of)
    export.write_clean_postings(res.jobs, f"{base}/jobs", fmt)
    export.write_skill_pairs(res.pairs, f"{base}/pairs", fmt)
    res.quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    jobs, pairs = read_clean_tables(spark, f"{base}/jobs", f"{base}/pairs", fmt)
    report = reports.cleaning_report(res.raw, res.checked, jobs, input_name)
    reports.write_json_report(report, f"{base}/cleaning_report")
    summary, doc = reports.insight_report(spark, jobs, pairs)
    failed = [r["key"] for r in summary.where(F.col("error").isNotNull()).collect()]
    if failed:
        raise RuntimeError(f"analyses failed: {', '.join(failed)}")
    reports.write_text(spark, doc, f"{base}/insight_report")
    counts = [("jobs", jobs.count()), ("pairs", pairs.count()), ("cleaning_report", 1),
              ("insight_report", summary.count())]
    result = small_frame(spark, counts, RESULT_SCHEMA)
    # Publishing is the last step: a marker naming the completed run.
    result.coalesce(1).write.mode("errorifexists").json(f"{out_dir.rstrip('/')}/published/{run_id}")
    return result


def latest_run(spark: SparkSession, out_dir: str):
    """Folder of the latest published run, or None."""
    marks = spark.read.format("binaryFile").option("recursiveFileLookup", "false")
    try:
        names = [r["path"] for r in marks.load(f"{out_dir.rstrip('/')}/published/*").select("path").collect()]
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing published yet
    runs = sorted({p.rstrip("/").split("/published/")[1].split("/")[0] for p in names})
    return f"{out_dir.rstrip('/')}/runs/{runs[-1]}" if runs else None

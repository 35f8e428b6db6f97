"""Sinks read back to the same rows."""

import os

from hirelens import tasks
from hirelens.schemas import JOBS_SCHEMA, PAIRS_SCHEMA
from hirelens.sources import export
from tests.support import diff, duck, spark_rows
from hirelens.plans import clean_sql as C


def _same(a, b):
    assert sorted(map(repr, spark_rows(a))) == sorted(map(repr, spark_rows(b)))


def test_clean_tables_round_trip_both_formats(spark, small_dir, scratch):
    res = tasks.cleaned(spark, small_dir)
    for fmt in ("parquet", "csv"):
        jp, pp = os.path.join(scratch, f"jobs-{fmt}"), os.path.join(scratch, f"pairs-{fmt}")
        export.write_clean_postings(res.jobs, jp, fmt)
        export.write_skill_pairs(res.pairs, pp, fmt)
        _same(export.read_clean_table(spark, jp, JOBS_SCHEMA, fmt), res.jobs)
        _same(export.read_clean_table(spark, pp, PAIRS_SCHEMA, fmt), res.pairs)


def test_raw_csv_round_trip_keeps_text(spark, scratch):
    # Text values made up for the test: quotes, commas, line breaks, padding, non-ASCII.
    rows = [{"job_id": 'a"b', "title": "x, y", "description_snippet": "line 1\nline 2 é中", "company": "  pad  ",
             "line_no": 1}, {"job_id": "", "title": "NA", "line_no": 2}]
    from hirelens.schemas import RAW_SCHEMA
    df = spark.createDataFrame([tuple(r.get(n) for n in RAW_SCHEMA.names) for r in rows], RAW_SCHEMA)
    back = export.export_raw_csv(spark, df, os.path.join(scratch, "raw-csv")).orderBy("line_no").collect()
    assert back[0].job_id == 'a"b' and back[0].title == "x, y" and back[0].company == "  pad  "
    assert back[0].description_snippet == "line 1\nline 2 é中"
    assert back[1].job_id is None and back[1].title == "NA"
    empty = export.export_raw_csv(spark, df.limit(0), os.path.join(scratch, "raw-empty"))
    assert empty.count() == 0 and not os.path.exists(os.path.join(scratch, "raw-empty"))


def test_odd_rows_match_reference_sql(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck(odd)
    for name, sql in [("dedup_postings", C.DEDUP_POSTINGS_SQL), ("clean_postings_table", C.CLEAN_POSTINGS_SQL),
                      ("quarantine_invalid", C.QUARANTINE_INVALID_SQL)]:
        problems = diff(getattr(tasks, name)(spark, odd), con, sql)
        assert not problems, name + "\n" + "\n".join(problems)


def test_read_raw_postings_from_csv(spark, small_dir, scratch):
    from pyspark.sql import functions as F
    from hirelens.sources import raw as raw_source, tables
    from hirelens.schemas import RAW_SCHEMA
    stored = spark.read.schema(RAW_SCHEMA).parquet(tables.table_path(small_dir, "raw_postings"))
    path = os.path.join(scratch, "raw-for-csv-read")
    export.write_raw_csv(stored, path)
    from_csv = raw_source.read_raw_postings(spark, path, fmt="csv")
    _same(from_csv, tables.raw_postings(spark, small_dir))
    missing = os.path.join(scratch, "raw-missing-cols")
    stored.drop("salary_midpoint").write.options(header=True).csv(missing)
    import pytest
    with pytest.raises(raw_source.MissingColumnsError):
        raw_source.read_raw_postings(spark, missing, fmt="csv")

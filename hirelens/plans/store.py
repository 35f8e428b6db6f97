"""A store of cleaned postings that grows one delivery (batch) at a time.

Layout under ``root`` (every table partitioned by ``batch``):

* ``seen_ids``       – job ids of all merged lines, each with its first line (keep-first state, pass 1)
* ``seen_content``   – hashes of the contents kept in pass 2, each with its first line (pass 2 state)
* ``dedup``          – deduplicated raw lines
* ``lines``          – deduplicated, standardised lines
* ``commits``        – one record per merged batch, written last

A batch is merged at most once: its outputs are written to its own
partitions (overwritten if a stopped merge is repeated) and the commit
record is written last; readers see committed batches only. Lines are
expected in feed order across batches (a later batch never holds an earlier
line), which makes keep-first a pair of anti joins against the state.

The cleaned postings are a view over the stored lines: validation, with the
reader's ``as_of``, and the role medians are computed on read, so the view
always equals a full rebuild for that date.
"""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import rules
from hirelens.operators import dedup as dd
from hirelens.operators import validation
from hirelens.operators.skills_table import explode_skills
from hirelens.plans.clean import finish_jobs, standardized_lines
from hirelens.plans.storage import empty_frame, small_frame
from hirelens.schemas import JOBS_NAMES, RAW_SCHEMA

BATCH = "batch"
#: Stored lines come in row groups of this size, so that many tasks can share the lines of one file.
ROW_GROUP_BYTES = 4 << 20


def _null_safe(left: DataFrame, right: DataFrame, cols):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


class PostingStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # Reading ---------------------------------------------------------------

    def _commits(self) -> list:
        try:
            return self.spark.read.schema("batch long, runs array<string>").json(self.path("commits")).collect()
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # nothing merged yet

    def committed(self) -> list:
        return sorted({r[BATCH] for r in self._commits() if r[BATCH] is not None})

    def committed_runs(self) -> set:
        return {run for r in self._commits() for run in (r["runs"] or [])}

    def read(self, table: str, schema: T.StructType, batches=None) -> DataFrame:
        batches = self.committed() if batches is None else batches
        if not batches:
            return empty_frame(self.spark, schema)
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
        df = self.spark.read.schema(full).parquet(self.path(table))
        return df.where(F.col(BATCH).isin(batches)).drop(BATCH)

    # Merging ---------------------------------------------------------------

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{self.path(table)}/{BATCH}={batch_id}")

    def _seen_content(self, batches) -> DataFrame:
        """Hashes of the kept contents. Stores of earlier versions hold the texts instead."""
        texts = [f for f in RAW_SCHEMA.fields if f.name in dd.CONTENT_KEY]
        hashes = [T.StructField(name, T.LongType()) for name in dd.CONTENT_HASHES]
        seen = self.read("seen_content", T.StructType(texts + hashes), batches)
        return seen.select(*[F.coalesce(name, told).alias(name) for name, told in zip(dd.CONTENT_HASHES, dd.content_hashes())])

    def merge(self, batch_raw: DataFrame, batch_id: int, skill_rules, as_of=rules.DEFAULT_AS_OF,
              runs=(), clean: bool = True, emit: bool = False) -> bool:
        """Merge one delivery of raw lines (NA tokens already nulled).
        ``emit`` also appends the batch's valid lines for downstream streams.
        Returns False when the batch was merged before."""
        done = self.committed()
        if batch_id in done:
            return False
        # Each pass writes its new keys with their lines, and the next one reads these short rows.
        keys = batch_raw.select("job_id", "line_no", *dd.content_hashes())
        first = dd.first_with_content(keys, ["job_id"])
        seen_ids = self.read("seen_ids", T.StructType([T.StructField("job_id", T.StringType())]), done)
        self._write(first.join(seen_ids, _null_safe(first, seen_ids, ["job_id"]), "left_anti"), "seen_ids", batch_id)
        contents = dd.first_lines(self.read_batch_table("seen_ids", batch_id), dd.CONTENT_HASHES)
        self._write(contents.join(self._seen_content(done), list(dd.CONTENT_HASHES), "left_anti"), "seen_content", batch_id)
        lines = dd.keep_lines(batch_raw, self.read_batch_table("seen_content", batch_id)).select(*RAW_SCHEMA.names)
        self._write(lines, "dedup", batch_id)
        if clean:
            stored = self.read_batch("dedup", batch_id)
            lines = standardized_lines(stored, skill_rules)
            self._write(lines.select(*[c for c in JOBS_NAMES if c in lines.columns], "line_no", "salary_parsed"), "lines", batch_id)
            if emit:
                checked = validation.with_reason(self.read_batch_table("lines", batch_id), as_of)
                self._emit(checked.where(F.col("reason").isNull()).drop("reason", "salary_parsed"), batch_id)
        record = json.dumps({BATCH: batch_id, "runs": sorted(runs)})
        small_frame(self.spark, [(record,)], T.StructType([T.StructField("value", T.StringType())])).write.mode(
            "overwrite").text(
            f"{self.path('commits')}/{BATCH}={batch_id}")
        return True

    def _emit(self, valid: DataFrame, batch_id: int) -> None:
        """Append the batch's valid lines to ``emitted`` for downstream streams.
        Written once: a repeated merge of the batch leaves committed output
        as it is, so a stream reading ``emitted`` never sees a batch twice.
        (Files appear only at job commit; hidden in-progress files do not
        count.)"""
        target = f"{self.path('emitted')}/{BATCH}={batch_id}"
        try:
            if self.spark.read.format("binaryFile").load(target).select("path").limit(1).count() > 0:
                return
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
        valid.write.mode("overwrite").parquet(target)

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMA).parquet(f"{self.path(table)}/{BATCH}={batch_id}")

    def read_batch_table(self, table: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(table)}/{BATCH}={batch_id}")

    # Views -----------------------------------------------------------------

    def dedup_lines(self) -> DataFrame:
        return self.read("dedup", RAW_SCHEMA)

    def checked_lines(self, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
        """Every stored line with the validation rule it fails on ``as_of``, or null."""
        lines = self.spark.read.parquet(self.path("lines"))
        return validation.with_reason(lines.where(F.col(BATCH).isin(self.committed())).drop(BATCH), as_of)

    def jobs(self, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
        valid = self.checked_lines(as_of).where(F.col("reason").isNull())
        return finish_jobs(valid.drop("reason", "line_no", "salary_parsed"))

    def pairs(self, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
        return explode_skills(self.jobs(as_of))

    def quarantine(self, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
        return validation.quarantined(self.checked_lines(as_of))

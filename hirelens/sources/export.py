"""CSV export of raw posting lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.plans.storage import empty_frame
from hirelens.schemas import JOBS_SCHEMA, PAIRS_SCHEMA, RAW_SCHEMA

# Write and read options that keep text exactly: doubled quotes inside quoted
# fields, line breaks kept inside quotes, no white space trimmed.
CSV_OPTIONS = dict(header=True, quote='"', escape='"', encoding="UTF-8",
                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)

#: Lines in one file of an export. Line breaks inside quotes keep readers from splitting a file, so each is read by one task.
LINES_PER_FILE = 50_000


def write_raw_csv(raw: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE) -> bool:
    """Write raw lines as headered UTF-8 CSV, in files of bounded length.
    Writes nothing for empty input and returns whether anything was written."""
    if raw.isEmpty():
        return False
    raw.select(*[f.name for f in RAW_SCHEMA.fields]).write.mode("errorifexists").options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=lines_per_file).csv(path)
    return True


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the declared schema (empty fields are null)."""
    return spark.read.schema(RAW_SCHEMA).options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)


def export_raw_csv(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Export and read back; an empty input gives an empty result and no file."""
    if not write_raw_csv(raw, path):
        return empty_frame(spark, RAW_SCHEMA)
    return read_raw_csv(spark, path)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Array columns as '|'-joined text, so every column has a CSV form."""
    return df.select(*[F.array_join(F.col(f.name), "|").alias(f.name) if isinstance(f.dataType, T.ArrayType)
                       else F.col(f.name) for f in df.schema.fields])


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a cleaned table as Parquet, or as headered UTF-8 CSV with list
    columns joined by '|'."""
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    elif fmt == "csv":
        _csv_ready(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unsupported table format: {fmt}")


def write_clean_postings(jobs: DataFrame, path: str, fmt: str = "parquet") -> None:
    write_table(jobs.select(*JOBS_SCHEMA.names), path, fmt)


def write_skill_pairs(pairs: DataFrame, path: str, fmt: str = "parquet") -> None:
    write_table(pairs.select(*PAIRS_SCHEMA.names), path, fmt)


def read_clean_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored cleaned table with its declared schema (either format)."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    text_schema = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType)
                                              else f.dataType) for f in schema.fields])
    df = spark.read.schema(text_schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
    return df.select(*[
        F.when(F.col(f.name).isNull(), F.array().cast(f.dataType)).otherwise(F.split(F.col(f.name), r"\|"))
        .alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in schema.fields])

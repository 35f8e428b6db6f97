"""Raw posting lines: read with the declared schema, missing-value tokens to null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import rules
from hirelens.functions.text import null_if_token
from hirelens.schemas import RAW_NAMES, RAW_SCHEMA, REQUIRED_COLUMNS, string_columns


class MissingColumnsError(ValueError):
    """The input lacks columns the cleaning needs."""


def require_columns(columns, required=REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise MissingColumnsError(f"input is missing required columns: {', '.join(missing)}")


def null_tokens(df: DataFrame, tokens=rules.NA_TOKENS) -> DataFrame:
    """Null every string field that equals a missing-value token exactly."""
    strings = set(string_columns(df.schema))
    return df.select(*[
        null_if_token(F.col(c), tokens).alias(c) if c in strings else F.col(c)
        for c in df.columns
    ])


def conform_raw(df: DataFrame, tokens=rules.NA_TOKENS) -> DataFrame:
    """Raw lines in declared column order and types, NA tokens nulled.

    Optional columns missing from ``df`` are added as nulls; required ones
    must be present."""
    require_columns(df.columns)
    present = set(df.columns)
    cols = []
    for field in RAW_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return null_tokens(df.select(*cols), tokens)


def read_raw_postings(spark: SparkSession, path: str, fmt: str = "parquet",
                      tokens=rules.NA_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read raw posting lines with the declared 28-column schema.

    Required columns are checked against the stored schema (Parquet footer
    or CSV header) before any job runs. CSV input is read as text with
    doubled-quote escaping; ``multi_line`` keeps line breaks inside quoted
    fields (it stops Spark from splitting one file, so turn it off for
    single-line exports)."""
    if fmt == "parquet":
        stored = spark.read.parquet(path).columns
        require_columns(stored)
        reader = spark.read.schema(RAW_SCHEMA).parquet(path)
    elif fmt == "csv":
        opts = dict(header=True, escape='"', quote='"', multiLine=multi_line,
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                    encoding="UTF-8", mode="PERMISSIVE")
        stored = spark.read.options(**opts).csv(path).columns
        require_columns(stored)
        # Read every field as text so no NA token is lost to a failed cast,
        # then cast with try_cast semantics after nulling the tokens.
        text_schema = ", ".join(f"`{n}` string" for n in RAW_NAMES)
        text = spark.read.options(**opts).schema(text_schema).csv(path)
        text = null_tokens(text, tokens)
        return text.select(*[
            F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields
        ])
    else:
        raise ValueError(f"unsupported raw format: {fmt}")
    return conform_raw(reader, tokens)

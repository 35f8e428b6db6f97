"""Stored tables under one base folder: ``<base>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.schemas import BLOCKED_SKILLS_SCHEMA, BOARD_PAGES_SCHEMA, SKILL_ALIASES_SCHEMA
from hirelens.sources.raw import read_raw_postings


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def raw_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_postings(spark, table_path(base_dir, "raw_postings"))


def skill_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(SKILL_ALIASES_SCHEMA).parquet(table_path(base_dir, "skill_aliases"))


def blocked_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(BLOCKED_SKILLS_SCHEMA).parquet(table_path(base_dir, "blocked_skills"))


def board_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(BOARD_PAGES_SCHEMA).parquet(table_path(base_dir, "board_pages"))

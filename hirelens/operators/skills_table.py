"""The posting-skill pairs table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.schemas import PAIRS_NAMES


def explode_skills(jobs: DataFrame) -> DataFrame:
    """One row per cleaned posting and skill, with posting attributes copied.

    A narrow ``explode``: rows never leave their partition. Copying the
    attributes here lets the skill analyses run without joining back to jobs."""
    cols = [F.col(c) if c in jobs.columns else F.lit(None).alias(c) for c in PAIRS_NAMES if c != "skill"]
    out = jobs.select(F.explode("skills_list").alias("skill"), *cols)
    return out.select(*PAIRS_NAMES)

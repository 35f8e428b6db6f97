"""Where jobs materialise intermediate results.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir`` (shared storage), never a machine-local folder."""

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CheckpointDirUnset(RuntimeError):
    """No shared checkpoint folder is configured."""


def checkpoint_dir(spark: SparkSession):
    """The configured checkpoint folder, or None."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str = None) -> str:
    """The configured checkpoint folder; ``fallback`` is set only when none is."""
    current = checkpoint_dir(spark)
    if current:
        return current
    if fallback is None:
        raise CheckpointDirUnset("set spark.checkpoint.dir to a shared folder")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder, or None without one."""
    base = checkpoint_dir(spark)
    if not base:
        return None
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table", row_group_bytes: int = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and continue
    from the written table.

    This cuts the lineage (a lost executor never recomputes the upstream
    shuffles), and readers of the table get column pruning and filter
    pushdown, which an RDD checkpoint of Java rows does not give. Without a
    configured folder the rows are persisted (memory, then disk) instead:
    later actions reuse them, and lost blocks are recomputed from lineage.
    Small row groups (``row_group_bytes``) let several tasks read one file."""
    spark = df.sparkSession
    path = new_table_path(spark, name)
    if path:
        options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
        df.write.mode("errorifexists").options(**options).parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame of ``schema``, planned in the JVM (no Python tasks)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def small_frame(spark: SparkSession, rows, schema) -> DataFrame:
    """A DataFrame of a few literal rows (reports, run records), planned in the JVM."""
    if not rows:
        return empty_frame(spark, schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])

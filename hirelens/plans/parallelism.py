"""Spreading under-partitioned inputs over the cluster.

A scan yields one task per file split; a large file that cannot be split
(for example a Parquet file of one row group) would leave all per-row work
downstream of it to one task. ``spread`` hash-partitions such an input by a
key when it has fewer partitions than the cluster has cores, and leaves
inputs that are already spread untouched."""

from pyspark.sql import DataFrame


def target_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.sparkContext.defaultParallelism)


def is_spread(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() >= target_partitions(df)


def spread(df: DataFrame, *keys) -> DataFrame:
    return df if is_spread(df) else df.repartition(target_partitions(df), *keys)

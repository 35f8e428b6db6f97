"""Least squares with one pooled effect for each group, solved across the cluster.

Every row states some values, each of which adds its effect to the row's
number, and belongs to a group that adds one more. Squared group effects are
penalised, which pulls groups with few rows towards zero. Given all other
effects, a group's effect follows from the group's sums, so only the effects of
the stated values are solved for, by conjugate gradients. The equations stay in
tables of how often values occur together and in each group: a step multiplies
them with one vector, whose length is the number of distinct values, and no
matrix is ever held in one place.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.plans.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package


#: Equations with up to this many entries (16 bytes each) are multiplied where the solver runs; it only saves the trips.
MOST_LOCAL = 2_000_000


def _flat(batch: pa.RecordBatch) -> tuple:
    """``at`` and ``times`` of all rows in a batch, with the row each entry belongs to."""
    lists = batch.column("values")
    entries = lists.flatten()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row, entries.field("at").to_numpy(), entries.field("times").to_numpy()


def _times(vector: np.ndarray):
    """Partial products of the equations with ``vector``, one for each part of their table."""

    def multiply(batches):
        out = np.zeros(len(vector))
        for batch in batches:
            row, at, times = _flat(batch)
            sums = np.bincount(row, times * vector[at], len(batch))
            value, share = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("value", "share"))
            own = value >= 0  # a value with all it occurs with; other rows are groups
            out += np.bincount(value[own].astype(int), sums[own], len(out))
            out -= np.bincount(at, times * (np.where(own, 0, share) * sums)[row], len(out))
        held = np.flatnonzero(out)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(out[held])], ["at", "product"])

    return multiply


def solve(equations: DataFrame, right: np.ndarray, weights: np.ndarray, precision: float = 1e-11) -> np.ndarray:
    """Conjugate gradients, scaled by how often each value occurs; of several solutions any is right."""
    narrow = equations.select("value", "share", "values")
    entries = narrow.agg(F.sum(F.size("values"))).first()[0]
    near = narrow.toArrow().to_batches() if entries <= MOST_LOCAL else None

    def product(vector):
        if near is None:
            parts = narrow.mapInArrow(_times(vector), "at int, product double").groupBy("at").agg(F.sum("product").alias("product")).toArrow()
        else:
            parts = pa.Table.from_batches(_times(vector)(near))
        out = np.zeros(len(vector))
        out[parts["at"].to_numpy()] = parts["product"].to_numpy()
        return out

    found, left = np.zeros(len(right)), right.copy()
    scaled = left / weights
    step, size = scaled, left @ scaled
    goal = precision ** 2 * size
    while size > goal:
        image = product(step)
        curve = step @ image
        if curve <= 0:  # nothing but rounding is left
            break
        found, left = found + size / curve * step, left - size / curve * image
        scaled = left / weights
        step, size = scaled + (left @ scaled) / size * step, left @ scaled
    return found


def group_effects(rows: DataFrame, penalty: float, keep) -> DataFrame:
    """``pool, rows, effect`` for ``rows(pool, y, stated)``, where ``stated`` is an array of distinct values.

    Minimises the squared errors of ``y`` plus ``penalty`` times the squared
    group effects; ``keep(value, rows)`` is the condition for values to have an
    effect. Each row must state values that together amount to a constant, such
    as one value of some factor. Null is a group like any other.
    """
    placed = rows.select("y", "stated", F.posexplode("stated").alias("n", "a"))
    pairs = placed.select("a", "y", F.explode(F.slice("stated", F.col("n") + 1, F.size("stated"))).alias("b"))
    together = materialize(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times"), F.sum("y").alias("y")), "values-together")
    alone = together.where(F.col("a") == F.col("b")).where(keep(F.col("a"), F.col("times")))
    # One short row for each distinct value is numbered here, never a row of the input.
    numbered = materialize(alone.select(F.col("a").alias("stated"), (F.row_number().over(Window.orderBy("a")) - 1).alias("at"), "times", "y"),
                           "numbered-values")
    number = lambda df, column, name: df.join(numbered.select(F.col("stated").alias(column), F.col("at").alias(name)), column)
    both = number(number(together, "a", "i"), "b", "j").select("i", "j", "times")
    both = both.union(both.where("i != j").select("j", "i", "times"))
    entry = lambda at: F.struct(F.col(at).alias("at"), F.col("times").cast("double").alias("times"))
    of_values = both.groupBy("i").agg(F.collect_list(entry("j")).alias("values")).select(
        F.col("i").alias("value"), F.lit(0.0).alias("share"), "values", F.lit(None).cast(rows.schema["pool"].dataType).alias("pool"),
        F.lit(0).cast("long").alias("rows"), F.lit(0.0).alias("y"))

    # A group's row lists each of its values once, however many rows it has.
    sums = rows.groupBy("pool").agg(F.count(F.lit(1)).alias("rows"), F.sum("y").alias("y"))
    held = number(rows.select("pool", F.explode("stated").alias("stated")).groupBy("pool", "stated").agg(F.count(F.lit(1)).alias("times")), "stated", "k")
    held = held.groupBy(F.col("pool").alias("holder")).agg(F.collect_list(entry("k")).alias("values"))
    of_groups = sums.join(held, F.col("pool").eqNullSafe(F.col("holder"))).select(
        F.lit(-1).alias("value"), (1 / (F.col("rows") + penalty)).alias("share"), "values", "pool", "rows", "y")
    equations = materialize(of_values.union(of_groups), "pooled-equations")

    known = numbered.select("at", "times", "y").toArrow().sort_by("at")
    weights = known["times"].to_numpy().astype(float)
    groups = equations.where("value < 0")
    moved = groups.select((F.col("share") * F.col("y")).alias("mean"), F.explode("values").alias("v")).groupBy("v.at").agg(
        F.sum(F.col("v.times") * F.col("mean")).alias("moved")).toArrow()
    right = known["y"].to_numpy().copy()
    right[moved["at"].to_numpy()] -= moved["moved"].to_numpy()
    effects = solve(equations, right, weights) if len(weights) else right

    def judge(batches):
        for batch in batches:
            row, at, times = _flat(batch)
            explained = np.bincount(row, times * effects[at], len(batch))
            share, y = (batch.column(c).to_numpy() for c in ("share", "y"))
            yield pa.RecordBatch.from_arrays([batch.column("pool"), batch.column("rows"), pa.array(share * (y - explained))], ["pool", "rows", "effect"])

    kind = rows.schema["pool"].dataType.simpleString()
    return groups.select("pool", "rows", "share", "y", "values").mapInArrow(judge, f"pool {kind}, rows long, effect double")

"""Skills that belong together: bundles asked for by many postings, and each skill's closest relatives."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.plans.storage import empty_frame, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

BUNDLES_SCHEMA = T.StructType([T.StructField("skills", T.StringType()), T.StructField("num_skills", T.IntegerType()),
                               T.StructField("postings", T.LongType()), T.StructField("lift", T.DoubleType())])
#: Sets compared with a block of skill lists at a time, which bounds a task's memory.
SETS_AT_ONCE = 2_000
#: Chance that the walker returns to its start.
RETURN = 0.15
#: Links (24 bytes each) that are sent to every task; walks over more of them are joined by shuffles.
MOST_SENT_LINKS = 10_000_000


def _listing(sets: np.ndarray):
    """For each of ``sets`` (rows of 0 and 1): how many postings list all of it, together with each single skill."""

    def count(batches):
        out, size = np.zeros(sets.shape), sets.sum(1)
        for batch in batches:
            lists = batch.column("held")
            held = np.zeros((len(lists), sets.shape[1]), np.float32)
            held[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
            weighted = held * batch.column("postings").to_numpy()[:, None].astype(float)
            for at in range(0, len(sets), SETS_AT_ONCE):
                part = slice(at, at + SETS_AT_ONCE)
                out[part] += (held @ sets[part].T == size[part]).T.astype(float) @ weighted
        row, skill = np.nonzero(out)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(skill), pa.array(out[row, skill].astype(np.int64))], ["row", "skill", "postings"])

    return count


def skill_bundles(jobs: DataFrame, min_percent: int = 1, smallest: int = 3) -> DataFrame:
    """``skills, num_skills, postings, lift``: sets that at least ``min_percent`` of postings list together.

    Only closed sets count: adding any skill to a bundle would lose a posting.
    They are grown from each other, one skill at a time. Every step counts all
    new sets in one pass over the distinct skill lists, which stay where they
    are; only the sets, as many as there are frequent ones, are held together.
    """
    total = jobs.count()
    least = max(1, -(-total * min_percent // 100))
    lists = jobs.select(F.array_distinct("skills_list").alias("skills"))
    common = lists.select(F.explode("skills").alias("skill")).where("skill IS NOT NULL").groupBy("skill").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    known = sorted((r["skill"], r["n"]) for r in common.collect())  # at most the length of a list times 100 / min_percent
    if len(known) < smallest:
        return empty_frame(jobs.sparkSession, BUNDLES_SCHEMA)
    names, alone = [k[0] for k in known], np.array([k[1] for k in known])
    number = F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, i)])
    held = F.array_sort(F.array_compact(F.transform("skills", lambda s: F.try_element_at(number, s))))
    lists = materialize(lists.select(held.alias("held")).where(F.size("held") >= smallest).groupBy("held").agg(
        F.count(F.lit(1)).alias("postings")), "skill-lists")

    closed, tried = {}, set()
    fresh = [frozenset([i]) for i in range(len(names))]
    while fresh:
        tried.update(fresh)
        sets = np.zeros((len(fresh), len(names)), np.float32)
        for row, members in enumerate(fresh):
            sets[row, list(members)] = 1
        counted = lists.mapInArrow(_listing(sets), "row long, skill long, postings long").groupBy("row", "skill").agg(
            F.sum("postings").alias("postings")).toArrow()
        listed = np.zeros(sets.shape, np.int64)
        listed[counted["row"].to_numpy(), counted["skill"].to_numpy()] = counted["postings"].to_numpy()
        grown = set()
        for row, members in enumerate(fresh):
            postings = int(listed[row].max())  # a set's own skills are on each of its postings
            if postings < least:
                continue
            full = frozenset(np.flatnonzero(listed[row] == postings).tolist())
            if full not in closed:
                closed[full] = postings
                grown.update(full | {int(i)} for i in np.flatnonzero((listed[row] >= least) & (listed[row] < postings)))
        fresh = list(grown - tried)

    rows = [(sorted(names[i] for i in s), n, float(n / total / np.prod(alone[list(s)] / total))) for s, n in closed.items() if len(s) >= smallest]
    table = pa.table({"skills": pa.array(["|".join(r[0]) for r in rows], pa.string()), "num_skills": pa.array([len(r[0]) for r in rows], pa.int32()),
                      "postings": pa.array([r[1] for r in rows], pa.int64()), "lift": pa.array([r[2] for r in rows], pa.float64())})
    return jobs.sparkSession.createDataFrame(table, BUNDLES_SCHEMA)


def skill_links(jobs: DataFrame, min_postings: int) -> DataFrame:
    """``skill, other, times``, in both directions: postings that list two skills, each on at least ``min_postings``."""
    lists = jobs.select(F.array_distinct("skills_list").alias("skills")).groupBy("skills").agg(F.count(F.lit(1)).alias("n"))
    placed = lists.select("n", "skills", F.explode("skills").alias("skill"))
    pairs = placed.select("skill", F.explode("skills").alias("other"), "n").groupBy("skill", "other").agg(F.sum("n").alias("times"))
    pairs = materialize(pairs, "skill-links")
    common = pairs.where((F.col("skill") == F.col("other")) & (F.col("times") >= min_postings)).select("skill")
    return pairs.where("skill != other").join(common, "skill").join(common.withColumnRenamed("skill", "other"), "other").select("skill", "other", "times")


def _walk(links: pa.Table, size: int):
    """Scores of all skills for each start, by conjugate gradients.

    With w the links and d their sums, the visits r of a walk from s solve
    (d - (1 - RETURN) w) (r / d) = RETURN s, and r / d is the score up to a factor.
    """
    a, b, w = (links[c].to_numpy() for c in ("a", "b", "times"))
    degree = np.bincount(a, w, size)

    def solve(start: int) -> np.ndarray:
        left = np.zeros(size)
        left[start] = RETURN
        found, step = np.zeros(size), left / degree
        goal = 1e-28 * (left @ step)
        fit = left @ step
        while fit > goal:
            image = degree * step - (1 - RETURN) * np.bincount(a, w * step[b], size)
            pace = fit / (step @ image)
            found, left = found + pace * step, left - pace * image
            scaled, before = left / degree, fit
            fit = left @ scaled
            step = scaled + fit / before * step
        return found * degree.sum()

    def scores(batches):
        for batch in batches:
            for start in batch.column("id").to_pylist():
                score = solve(start)
                reached = np.flatnonzero(score)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(reached), start)), pa.array(reached), pa.array(score[reached])], ["a", "b", "score"])

    return scores


def _joined_walk(links: DataFrame) -> DataFrame:
    """The same scores by shuffles alone: sums over walks of up to 1, 2, 4, ... 256 steps."""
    sums = links.groupBy("a").agg(F.sum("times").alias("degree"))
    whole = sums.agg(F.sum("degree").alias("whole"))
    step = materialize(links.join(sums, "a").select("a", "b", ((1 - RETURN) * F.col("times") / F.col("degree")).alias("p")), "walk")
    visits = sums.select("a", F.col("a").alias("b"), F.lit(RETURN).alias("p"))
    then = lambda x, y: x.select("a", F.col("b").alias("via"), F.col("p").alias("p1")).join(
        y.select(F.col("a").alias("via"), "b", F.col("p").alias("p2")), "via").select("a", "b", (F.col("p1") * F.col("p2")).alias("p"))
    add = lambda x: materialize(x.groupBy("a", "b").agg(F.sum("p").alias("p")), "walk")
    for _ in range(8):
        visits, step = add(visits.union(then(step, visits))), add(then(step, step))
    return visits.join(sums.withColumnRenamed("a", "b"), "b").crossJoin(F.broadcast(whole)).select(
        "a", "b", (F.col("p") * F.col("whole") / F.col("degree")).alias("score"))


def related_skills(jobs: DataFrame, min_postings: int = 15, most: int = 10) -> DataFrame:
    """``skill, related, score``: the skills that a walk along shared postings, returning to its start now and then,
    visits most often in relation to how common they are. Scores that agree in ten digits are ties, broken by name."""
    links = materialize(skill_links(jobs, min_postings), "skill-links")
    # One short row for each distinct skill is numbered here, never a posting.
    names = materialize(links.select("skill").distinct().select("skill", (F.row_number().over(Window.orderBy("skill")) - 1).alias("id")), "linked-skills")
    of = lambda column, name: names.select(F.col("skill").alias(column), F.col("id").alias(name))
    numbered = links.join(of("skill", "a"), "skill").join(of("other", "b"), "other").select("a", "b", F.col("times").cast("double").alias("times"))
    if links.count() <= MOST_SENT_LINKS:
        starts = names.select("id").repartition(jobs.sparkSession.sparkContext.defaultParallelism)
        scores = starts.mapInArrow(_walk(numbered.toArrow(), names.count()), "a long, b long, score double")
    else:
        scores = _joined_walk(numbered)
    named = scores.where("a != b").join(of("skill", "a"), "a").join(of("related", "b"), "b")
    digits = F.lit(9) - F.floor(F.log10("score"))
    order = Window.partitionBy("skill").orderBy(F.desc(F.rint(F.col("score") * F.pow(F.lit(10.0), digits)) / F.pow(F.lit(10.0), digits)), "related")
    return named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("skill", "related", "score")

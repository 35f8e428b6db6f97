"""Mixing sources to target weights by Pareto order sampling.

Sources share a word budget by weight. A source cannot give more than
``max_repeats`` times its words; what it cannot take is shared among the
others, again by weight, until no target exceeds its limit (found in one
pass over the sources ordered by limit per unit of weight).

Inside a source, long documents are owed more copies than short ones: a text
of twice the words counts ``2 ** length_power`` times as much, within the same
limit and the same target for the source. The whole part of what a document is
owed is allocated for certain. The fraction is its inclusion probability p,
and documents are ranked by random odds u/(1-u) divided by inclusion odds
p/(1-p); the source takes one more copy in that order until its words are used
up. The order of a source is never sorted as a whole: its scores are summed in
narrow bins first, and only the bin in which the budget ends is cut row by row.

The result is a law per source and length class (whole copies, p and a cut
score), so applying it to documents is a join with a few rows per source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.texts import SPACED_WORD, unit_interval, whole_text
from hirelens.plans.storage import materialize

BINS = 4096


@dataclass(frozen=True)
class MixPlan:
    """How much of every source goes into a mix; see the module's text."""

    weights: tuple = (5, 2, 1)
    total_share: float = 1.5
    max_repeats: int = 2
    length_power: float = 0.25


def word_count(text: str = "text") -> Column:
    return F.regexp_count(whole_text(text), F.lit(f"({SPACED_WORD})")).cast("long")


def length_class(size: str = "size") -> Column:
    """Binary digits of the word count; no words count like one."""
    return F.length(F.bin(F.greatest(F.col(size), F.lit(1))))


def fill_by_weight(shares: DataFrame, budget: Column, order: str, within: tuple = ()) -> DataFrame:
    """``shares(limit, weight, fill)`` plus ``water``: the least of ``limit`` and ``water * weight`` adds up to ``budget``.

    ``fill`` is the level at which a row reaches its limit, and ``order`` tells
    rows of one level apart.
    """
    by_fill = Window.partitionBy(*within).orderBy("fill", F.col(order).asc_nulls_last())
    # Were every row before this one at its limit, the others would share what is left at this level.
    # The level rises while that holds and falls after, so the highest one is the water level.
    left = budget - F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("limit")
    open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return shares.withColumn("level", F.try_divide(left, open_weight)).withColumn(
        "water", F.coalesce(F.max("level").over(Window.partitionBy(*within)), F.lit(0.0))).drop("level")


def source_targets(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """``sources(source, source_size)`` plus ``target`` words.

    Weights repeat over the sources in code point order, null last. The
    windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    ranked = sources.withColumns({
        "weight": F.element_at(weights, (F.row_number().over(by_name) - 1) % len(plan.weights) + 1),
        "limit": (F.col("source_size") * plan.max_repeats).cast("double"),
        "budget": F.sum("source_size").over(Window.partitionBy()) * plan.total_share})
    filled = fill_by_weight(ranked.withColumn("fill", F.col("limit") / F.col("weight")), F.col("budget"), "source")
    return filled.select("source", "source_size", F.least("limit", F.col("water") * F.col("weight")).alias("target"))


def copies_owed(classes: DataFrame, plan: MixPlan) -> DataFrame:
    """``classes(source, length, class_size, source_size, target)`` plus ``owed``, the copies due to each document.

    Over the words of a source they add up to its target.
    """
    emphasis = F.pow(F.lit(2.0), plan.length_power * F.col("length"))
    ranked = classes.withColumns({"emphasis": emphasis, "limit": (F.col("class_size") * plan.max_repeats).cast("double"),
                                  "weight": F.col("class_size") * emphasis, "fill": plan.max_repeats / emphasis})
    filled = fill_by_weight(ranked, F.col("target"), "length", ("source",))
    owed = F.least(F.lit(float(plan.max_repeats)), F.col("water") * F.col("emphasis"))
    return filled.select(*classes.columns, owed.alias("owed"))


def mix_law(docs: DataFrame, plan: MixPlan = MixPlan(), doc_id: str = "doc_id", text: str = "text",
            source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The sampling frame and the law of the mix.

    The frame has one narrow row per document: ``doc_id, source, size, length,
    draw``. The law has one row per source and length class: ``source, length,
    source_size, target, whole, p, cut``. A document takes ``whole`` copies,
    and one more if its draw's score is at most ``cut``.
    """
    frame = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                    word_count(text).alias("size"),
                                    unit_interval(F.col(doc_id), whole_text(text)).alias("draw"))
                            .withColumn("length", length_class()), "mix-frame")
    classes = materialize(frame.groupBy("source", "length").agg(F.sum("size").alias("class_size")), "mix-classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("class_size").alias("source_size")), plan)
    owed = copies_owed(_join_law(classes, targets), plan)
    whole = F.floor("owed")
    certain = F.sum(whole * F.col("class_size")).over(Window.partitionBy("source"))
    rates = materialize(owed.select("source", "length", "source_size", "target", whole.alias("whole"),
                                    (F.col("owed") - whole).alias("p"), (F.col("target") - certain).alias("rest")), "mix-rates")

    scored = _join_law(frame, rates, "length").where((F.col("p") > 0) & (F.col("size") > 0)).select(
        "source", "size", score().alias("score"), "rest")
    scored = scored.withColumn("bin", F.floor(F.col("score") * BINS).cast("int"))
    bins = scored.groupBy("source", "bin").agg(F.sum("size").alias("in_bin"))
    before = F.sum("in_bin").over(Window.partitionBy("source").orderBy("bin")) - F.col("in_bin")
    bins = bins.withColumn("before", before).drop("in_bin")
    running = F.sum("size").over(Window.partitionBy("source", "bin").orderBy("score"))
    placed = _join_law(scored.withColumn("running", running), bins, "bin")
    # A document goes in if that brings the source closer to its target than leaving it out.
    taken = F.col("before") + F.col("running") - F.col("size") / 2 <= F.col("rest")
    cuts = placed.where(taken).groupBy("source").agg(F.max("score").alias("cut"))
    return frame, materialize(_join_law(rates.drop("rest"), cuts, how="left"), "mix-law")


def score(draw="draw", p="p") -> Column:
    """Random odds over inclusion odds, s, mapped to s / (1 + s) so that it lies in (0, 1)."""
    u, p = F.col(draw), F.col(p)
    return u * (1 - p) / (u * (1 - p) + (1 - u) * p)


def copies(law: str = "", draw: str = "draw") -> Column:
    """Copies of a document joined with the law of its source (columns, or fields of the struct ``law``)."""
    whole, p, cut = (f"{law}.{c}" if law else c for c in ("whole", "p", "cut"))
    extra = (F.col(p) > 0) & (score(draw, p) <= F.col(cut))
    return (F.col(whole) + F.when(extra, 1).otherwise(0)).cast("int")


def _join_law(rows: DataFrame, law: DataFrame, *also: str, how: str = "inner") -> DataFrame:
    """Joins by source, where null is a source of its own, and by further columns without nulls."""
    named = law.withColumnsRenamed({c: f"law_{c}" for c in ("source", *also)})
    same = F.col("source").eqNullSafe(F.col("law_source"))
    for c in also:
        same = same & (F.col(c) == F.col(f"law_{c}"))
    return rows.join(named, same, how).drop("law_source", *[f"law_{c}" for c in also])


def mixed_counts(docs: DataFrame, plan: MixPlan = MixPlan(), **columns) -> DataFrame:
    """``doc_id, size, source, source_size, target, copies, taken`` for every document.

    Null texts have no words and take none; null is a source of its own;
    repeated rows are drawn alike. An empty table gives an empty result.
    """
    frame, law = mix_law(docs, plan, **columns)
    return _join_law(frame, law, "length").select(
        "doc_id", "size", "source", "source_size", "target", copies().alias("copies"),
        (F.col("size") * copies()).alias("taken"))


def mix_documents(docs: DataFrame, plan: MixPlan = MixPlan(), doc_id: str = "doc_id", text: str = "text",
                  source: str = "source") -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as the mix takes it.

    A document of no words is drawn like one of a single word.
    """
    _, law = mix_law(docs, plan, doc_id, text, source)
    law = law.select(F.struct("source", "length", "whole", "p", "cut").alias("_law"))
    rows = docs.withColumns({"_draw": unit_interval(F.col(doc_id), whole_text(text)), "_size": word_count(text)})
    joined = rows.withColumn("_length", length_class("_size")).join(
        law, F.col(source).eqNullSafe(F.col("_law.source")) & (F.col("_length") == F.col("_law.length")))
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies("_law", "_draw")))).select(*docs.columns)

"""Quality rules: a decision list learned from labelled documents.

Every document is reduced to a few counts over its whole text. Two fixed rules
reject what is too short or mostly repetition. For the rest, sequential
covering learns an ordered list of rules from labelled documents: each rule is
a conjunction of thresholds, grown on one part of the labels until it covers
low quality only, pruned on the other part, and kept if it stays precise
there; what it covers is then set aside and the next rule is grown. The list
becomes one Spark conditional expression, readable and free of model files.
"""

import math
import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_distinct", "n_marks")
WINDOW = 5
_SPACE = " \t\n\r\x0b\x0c"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What rules may test, as shares that do not depend on a text's length.
FEATURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "exclamations_per_word": ("n_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def repeated_words(words: list) -> int:
    """Words inside any run of ``WINDOW`` words that the text holds more than once."""
    runs = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    hit, end = 0, 0
    for at, run in enumerate(runs):
        if times[run] > 1:
            hit += at + WINDOW - max(end, at)
            end = at + WINDOW
    return hit


def text_counts(text: str) -> tuple:
    """The values of ``COUNTS`` for one text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return (len(words), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(data) - len(data.translate(None, _UPPER)), len(set(words)), text.count("!"))


def counts_column(text: str = "text") -> Column:
    """Struct of ``COUNTS``; null texts have no words."""

    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([text_counts(t or "") for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], COUNTS)

    return F.arrow_udf(count, ", ".join(f"{c} long" for c in COUNTS))(F.col(text))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, counts: str) -> Column:
        part, whole = (F.col(f"{counts}.{c}") for c in FEATURES[self.feature])
        share = F.when(whole > 0, part / whole).otherwise(0.0)
        return share > self.threshold if self.above else share <= self.threshold

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, list(FEATURES).index(self.feature)]
        return column > self.threshold if self.above else column <= self.threshold


def _all_hold(rule, values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(values), bool), *(c.holds(values) for c in rule)])


#: Bits that state one condition: its feature, its threshold among 64 and its direction.
CONDITION_BITS = math.log2(len(FEATURES) * 64 * 2)


def _grow(values: np.ndarray, low: np.ndarray) -> list:
    """Adds the condition with the highest information gain as long as it tells more than stating it costs."""
    rule, inside = [], np.ones(len(low), bool)
    while (~low[inside]).any():
        p0, n0 = low[inside].sum(), inside.sum()
        best = (CONDITION_BITS, None)
        for j, feature in enumerate(FEATURES):
            column = values[inside, j]
            for threshold in np.unique(np.quantile(column, np.linspace(0, 1, 65))):
                below = column <= threshold
                for above, held in ((False, below), (True, ~below)):
                    p, n = low[inside][held].sum(), held.sum()
                    if p and (gain := p * (np.log2(p / n) - np.log2(p0 / n0))) > best[0] + 1e-9:
                        # Halfway to the next value, so that neither side lies at the edge.
                        middle = (column[below].max() + column[~below].min()) / 2 if n < len(column) else threshold
                        best = (gain, Condition(feature, above, float(middle)))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(values)
    return rule


def _precision(rule, values, low) -> tuple:
    held = _all_hold(rule, values)
    return ((low[held].sum() + 1) / (held.sum() + 2) if held.any() else 0.0), int(held.sum())


def learn_rules(values: np.ndarray, low: np.ndarray, precision: float = 0.95) -> list:
    """Ordered rules (lists of conditions) that cover low quality; rows of ``values`` follow ``FEATURES``.

    Labels may be wrong. The purest rule so far shows how pure a rule can be,
    and others must come within ``precision`` of it; none counts that is nearer
    to the share of low quality in all labels than to certainty. What a rule
    covers is set aside, whether it is kept or not, until no condition is left
    that tells more than it costs.
    """
    rules, base, purest = [], low.mean() if len(low) else 0.0, 0.0
    grow = np.arange(len(low)) % 3 > 0
    while rule := _grow(values[grow], low[grow]):
        held_out = values[~grow], low[~grow]
        while len(rule) > 1 and _precision(rule[:-1], *held_out)[0] >= _precision(rule, *held_out)[0]:
            rule = rule[:-1]
        share, covered = _precision(rule, *held_out)
        doubt = 2 * math.sqrt(share * (1 - share) / max(covered, 1))  # what chance may add or take away
        purest = max(purest, share - doubt)
        if covered and share >= min(precision * purest, (covered + 1) / (covered + 2)) and share > (1 + base) / 2:
            rules.append(rule)
        left = ~_all_hold(rule, values)
        values, low, grow = values[left], low[left], grow[left]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, doc_id: str = "doc_id", text: str = "text") -> list:
    """Rules learned from at most ``most_labels`` labelled documents, picked by the hash of their id.

    What the fixed rules reject teaches nothing more and is left out.
    ``labels(doc_id, quality)`` has 1 for good and 0 for low quality; rows
    without either are left out. Without labels there are no rules.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_id"), "quality")
    picked = known.orderBy(F.xxhash64("_id"), "quality").limit(most_labels)
    # The broadcast side has two numbers for each of at most most_labels rows.
    texts = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
    rows = texts.join(F.broadcast(picked), F.col("_doc") == F.col("_id")).select(
        "quality", F.xxhash64("_id").alias("_order"), counts_column("_text").alias("c"))
    rows = rows.where(~base_failed("c")).select("quality", "_order", "c.*").toArrow()
    if not rows.num_rows:
        return []
    rows = rows.sort_by("_order")
    column = lambda name: rows[name].to_numpy().astype(float)
    values = np.stack([np.divide(column(a), column(b), out=np.zeros(rows.num_rows), where=column(b) > 0)
                       for a, b in FEATURES.values()], axis=1)
    return learn_rules(values, column("quality") == 0)


def base_failed(counts: str) -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated runs."""
    words = F.col(f"{counts}.n_words")
    return (words < 10) | (100 * F.col(f"{counts}.n_repeat_words") > 20 * words)


def verdict(rules: list, counts: str) -> Column:
    """False for what the first matching rule rejects, true for all else."""
    out = F.when(base_failed(counts), False)
    for rule in rules:
        held = rule[0].column(counts)
        for condition in rule[1:]:
            held = held & condition.column(counts)
        out = out.when(held, False)
    return out.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus ``counts`` (struct of ``COUNTS``), ``base_failed`` and ``kept``.

    Null texts have no words and fail. Every row is judged, repeated or not;
    added columns replace input columns of the same name.
    """
    rules = fit_rules(docs, labels, doc_id=doc_id, text=text)
    return docs.withColumn("counts", counts_column(text)).withColumns(
        {"base_failed": base_failed("counts"), "kept": verdict(rules, "counts")})


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject; all its columns stay as they are."""
    return judge_quality(docs.select("doc_id", "text", F.struct("*").alias("row")), labels).where("kept").select("row.*")

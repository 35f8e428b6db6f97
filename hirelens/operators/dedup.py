"""Keep-first deduplication of raw posting lines.

"First" is the smallest ``line_no`` (feed order). Both passes run on a narrow
projection of key columns as ``min(line_no)``, which Spark aggregates before
the shuffle, so a hot key (one employer, or the group of null ids) costs one
row per task. Content keys are compared by 128 bits of their hashes: numbers
are aggregated in hash tables, texts only after a sort. Few lines are dropped and few are delivered twice, so whole rows
only meet the numbers of these; all others pass without a shuffle. Nothing
depends on how the input is stored or partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.plans.parallelism import is_spread
from hirelens.plans.storage import materialize

ORDER_COLUMN = "line_no"
ID_KEY = ("job_id",)
CONTENT_KEY = ("title", "company", "location", "date_posted")
CONTENT_HASHES = ("_content_a", "_content_b")
#: Numbers of dropped and repeated lines that are sent to every task; more of them are joined by a shuffle.
MAX_BROADCAST_LINES = 1_000_000


def content_hashes(columns=CONTENT_KEY) -> list[Column]:
    """Two independent hashes of the columns' exact values. A null takes a place of its own, so (null, x) and (x, null) differ."""
    told = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *told).alias(name) for seed, name in enumerate(CONTENT_HASHES)]


def first_lines(keys: DataFrame, key_cols, order_col: str = ORDER_COLUMN) -> DataFrame:
    """The smallest ``order_col`` for each key (nulls form one group)."""
    return keys.groupBy(*key_cols).agg(F.min(order_col).alias(order_col))


def first_with_content(keys: DataFrame, key_cols, order_col: str = ORDER_COLUMN) -> DataFrame:
    """The smallest ``order_col`` for each key, with the content hashes of that line."""
    return keys.groupBy(*key_cols).agg(F.min(order_col).alias(order_col), *[F.min_by(h, order_col).alias(h) for h in CONTENT_HASHES])


def keep_lines(raw: DataFrame, kept: DataFrame, order_col: str = ORDER_COLUMN) -> DataFrame:
    """Rows of the kept line numbers, each line once (rows of one number are copies of the same line)."""
    if not is_spread(raw):  # then the rows must be dealt out over the cluster anyway
        return raw.join(kept.select(order_col), order_col, "left_semi").dropDuplicates([order_col]).select(*raw.columns)
    kept = kept.select(order_col, F.lit(True).alias("_stays"))
    apart = raw.groupBy(order_col).agg(F.count(F.lit(1)).alias("_times")).join(kept, order_col, "left")
    apart = materialize(apart.where("_stays IS NULL OR _times > 1").drop("_times"), "lines-apart")
    if apart.limit(MAX_BROADCAST_LINES + 1).count() <= MAX_BROADCAST_LINES:
        apart = F.broadcast(apart)
    plain = raw.join(apart, order_col, "left_anti")
    repeated = raw.join(apart.where("_stays"), order_col, "left_semi").dropDuplicates([order_col])
    return plain.unionByName(repeated).select(*raw.columns)


def dedup_postings(raw: DataFrame, id_key=ID_KEY, content_key=CONTENT_KEY,
                   order_col: str = ORDER_COLUMN) -> DataFrame:
    """Keep the first line per ``job_id``, then the first surviving line per
    (title, company, location, date_posted). Raw text is compared exactly,
    nulls equal nulls. A line delivered twice comes out once."""
    return keep_lines(raw, kept_lines(raw, id_key, content_key, order_col), order_col)


def kept_lines(raw: DataFrame, id_key=ID_KEY, content_key=CONTENT_KEY, order_col: str = ORDER_COLUMN) -> DataFrame:
    """Numbers of the lines that both passes keep."""
    content_key = [c for c in content_key if c in raw.columns]
    if not content_key:
        return first_lines(raw, id_key, order_col)
    survivors = first_with_content(raw.select(*id_key, order_col, *content_hashes(content_key)), id_key, order_col)
    return first_lines(survivors, CONTENT_HASHES, order_col)


def first_per_id(raw: DataFrame, id_key=ID_KEY, order_col: str = ORDER_COLUMN) -> DataFrame:
    """Rows of the first pass only: first line per ``job_id``, copies once."""
    return keep_lines(raw, first_lines(raw, id_key, order_col), order_col)

"""URL filtering by dated lists.

List entries are dated events: a pattern (a host or a parent domain) is added
to a list or removed from it. Each event opens a validity interval that ends
with the next event of the same pattern and list, and a capture is judged by
the entries in force when it was fetched, not by today's list.

Captures of one host at one time share their verdict, so the join sees every
(host, fetch time) once, however many pages a host has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: str = "url") -> Column:
    """Lower-case host of a URL, without user, port and closing dot; null where there is none."""
    host = F.regexp_extract(F.lower(F.col(url)), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host and each domain above it: ``a.b.com`` gives ``a.b.com``, ``b.com``, ``com``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``entries(list, pattern, action, dated)`` -> ``list, pattern, valid_from, valid_to`` (exclusive, null if open).

    ``action`` is ``add`` or ``remove``. Of several events at one time the
    removal counts. Entries without a list, pattern or date never hold.
    """
    known = entries.where(F.col("list").isNotNull() & F.col("dated").isNotNull() & F.col("pattern").isNotNull())
    at_once = known.groupBy("list", F.lower("pattern").alias("pattern"), "dated").agg(
        F.bool_and(F.col("action") == "add").alias("added"))
    following = F.lead("dated").over(Window.partitionBy("list", "pattern").orderBy("dated"))
    return (at_once.withColumn("valid_to", following).where("added")
                   .select("list", "pattern", F.col("dated").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` plus ``host``, ``lists`` (sorted names of the lists in force for it) and ``blocked``.

    A capture without a host or a fetch time is on no list. Repeated captures
    are kept. Added columns replace input columns of the same name.
    """
    rows = captures.select([c for c in captures.columns if c not in ("host", "lists", "blocked")])
    rows = rows.withColumn("host", url_host(url))
    seen = (rows.select("host", F.col(fetched_at).alias("at")).where(F.col("host").isNotNull() & F.col("at").isNotNull())
                .distinct().withColumn("pattern", F.explode(parent_domains(F.col("host")))))
    active = validity_intervals(entries)
    held = (seen.join(active, "pattern")
                .where((F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
                .groupBy(F.col("host").alias("_host"), F.col("at").alias("_at")).agg(F.array_sort(F.collect_set("list")).alias("lists")))
    return (rows.join(held, (F.col("host") == F.col("_host")) & (F.col(fetched_at) == F.col("_at")), "left")
                .drop("_host", "_at")
                .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
                .withColumn("blocked", F.size("lists") > 0))

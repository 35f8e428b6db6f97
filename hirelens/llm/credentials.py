"""Secret scan with multipart credential linking.

Plain patterns find what is a secret on its own: assignments to secret-like
names, access keys and long hexadecimal runs. Other finds are weak: a user or
client identifier, a long random-looking token or a service address means
little alone, but together they are a working credential. Weak candidates are
therefore joined by interval within a scope (a stretch of the same text) and
reported only where complementary parts stand together.

Positions count code points, with exclusive ends. The text is scanned by
built-in regular expressions only: the pieces between the matches of a pattern
and the matches themselves add up to every match's position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.texts import in_parts, once, running_sum, whole_text
from hirelens.plans.storage import materialize

#: Kind: (pattern, group whose length counts, least length). A shorter match is dropped.
BASE = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # A run shorter than asked holds no longer one, so the patterns ask for the length themselves.
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 0),
    "hex": (r"[0-9a-f]{24,}", 0, 0),
}
#: Weak candidates and what each needs nearby.
WEAK = {
    "identifier": (r"""(?i:access_?key(?:_?id)?|client_?id|account(?:_?id)?|user(?:_?name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}""", ("secret",)),
    "secret": (r"[A-Za-z0-9+/_-]{32,}", ("identifier", "endpoint")),
    "endpoint": (r"""(?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>]+""", ("secret",)),
}
KINDS = [*BASE, *WEAK]
#: What a base find can stand for when it completes a weak one.
ROLE = {"assign": "secret", "hex": "secret", "access": "identifier"}

SPAN = "struct<start:int,kind:int,stop:int>"


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """All matches of ``pattern`` as ``array<struct<start, kind, stop>>``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    between = F.split(text, pattern, -1)
    # What stands between two matches and the match after it, one after another, make up the text.
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, m: F.length(gap) + F.length(m))
    ends = F.arrays_zip(running_sum(steps).alias("stop"), found.alias("m"), judged.alias("j"))
    spans = F.transform(F.filter(ends, lambda x: F.length(x["j"]) >= least), lambda x: F.struct(
        (x["stop"] - F.length(x["m"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["stop"].alias("stop")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, which are sorted; whole parts of these are passed over at once."""
    meet = lambda a, b: (a["start"] < b["stop"]) & (b["start"] < a["stop"])
    bounded = F.transform(in_parts(others), lambda p: F.struct(
        F.array_min(p["start"]).alias("start"), F.array_max(p["stop"]).alias("stop"), p.alias("held")))
    return once(bounded, lambda parts: F.filter(spans, lambda s: ~F.exists(
        parts, lambda p: F.coalesce(meet(s, p), F.lit(False)) & F.exists(p["held"], lambda o: meet(s, o)))))


def find_credentials(docs: DataFrame, scope: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, base, linked`` for every document: two arrays of ``struct<start, kind, stop>``.

    ``base`` holds the plain finds and ``linked`` the weak candidates that
    have a complementary part beside them within ``scope`` characters; both are sorted and
    ``kind`` is a position in ``KINDS``. A weak candidate that overlaps a base
    find is dropped, as that text is reported already. A null text is empty;
    rows with the same id and text get the same finds, and each keeps its row.
    """
    body = whole_text(text)
    base = F.array_sort(F.concat(*[_spans(body, kind, *rule) for kind, rule in BASE.items()]))
    weak = F.concat(*[_spans(body, kind, pattern) for kind, (pattern, _) in WEAK.items()])
    scanned = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("text_key"),
                          base.alias("base"), weak.alias("weak"))
    fresh = F.when(F.size("weak") > 0, _apart(F.col("weak"), F.col("base"))).otherwise(F.col("weak"))
    scanned = materialize(scanned.withColumn("weak", fresh), "credential-parts")

    kinds = F.array(*[F.lit(ROLE.get(k, k)) for k in KINDS])
    parts = scanned.where(F.size("weak") > 0).distinct().select(
        "doc_id", "text_key", F.explode(F.concat("base", "weak")).alias("part"))
    parts = parts.withColumn("role", F.element_at(kinds, F.col("part.kind") + 1))
    # Interval join: both sides meet in cells of one scope's width; a part also visits every cell within its scope.
    needs = F.create_map(*[x for k, (_, need) in WEAK.items() for x in (F.lit(k), F.array(*map(F.lit, need)))])
    cell = lambda position: F.floor(position / F.lit(scope))
    asking = parts.where(F.col("part.kind") >= len(BASE)).select(
        "doc_id", "text_key", "part", F.explode(needs[F.col("role")]).alias("role"),
        F.sequence(cell(F.col("part.start") - scope), cell(F.col("part.stop") + scope)).alias("cells"))
    asking = asking.withColumn("cell", F.explode("cells")).drop("cells")
    # A cell is as wide as the scope, so what one document offers in a cell stays small.
    offered = parts.withColumn("cell", F.explode(F.sequence(cell(F.col("part.start")), cell(F.col("part.stop")))))
    offered = offered.groupBy("doc_id", "text_key", "role", "cell").agg(
        F.array_sort(F.collect_set(F.struct(F.col("part.start").alias("start"), F.col("part.stop").alias("stop")))).alias("offers"))
    # What lies inside the candidate itself, like a long path in an address, completes nothing.
    near = lambda o: (o["start"].between(F.col("a.part.stop"), F.col("a.part.stop") + scope)
                      | o["stop"].between(F.col("a.part.start") - scope, F.col("a.part.start")))
    linked = (asking.alias("a").join(
        offered.alias("o"), F.col("a.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("a.text_key") == F.col("o.text_key"))
        & (F.col("a.role") == F.col("o.role")) & (F.col("a.cell") == F.col("o.cell")))
        .where(F.exists("offers", near))
        .groupBy(F.col("a.doc_id").alias("linked_id"), F.col("a.text_key").alias("linked_key"))
        .agg(F.array_sort(F.collect_set("a.part")).alias("linked")))
    return (scanned.join(linked, F.col("doc_id").eqNullSafe(F.col("linked_id")) & (F.col("text_key") == F.col("linked_key")), "left")
                   .select("doc_id", "base", F.coalesce("linked", F.array().cast(f"array<{SPAN}>")).alias("linked")))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined by start, then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")

"""Skill-name normalisation as Column expressions.

Alias and block lists are rule tables. When they are small (the normal case)
they are embedded in the plan as literals, so normalisation is a narrow,
per-row expression with no join and no shuffle. ``load_skill_rules`` checks
the size before doing so and hands larger tables on as they are, for a join.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens import rules
from hirelens.functions.text import strip_ws, title_case

# Rule tables up to this many rows are embedded in the plan as literals.
MAX_LITERAL_RULES = 20000


@dataclass(frozen=True)
class SkillRules:
    aliases: dict = field(default_factory=dict)
    blocked: tuple = ()


@dataclass(frozen=True)
class RuleTables:
    """Rule tables too large to embed; normalisation joins them."""

    aliases: DataFrame
    blocked: DataFrame


def load_skill_rules(aliases: DataFrame, blocked: DataFrame, max_rows: int = MAX_LITERAL_RULES):
    """The rule tables as literals while each has at most ``max_rows`` rows, else as tables.

    The driver never receives more than ``max_rows + 1`` rows of either."""
    alias_rows = aliases.select("alias", "canonical").where(F.col("alias").isNotNull()).limit(max_rows + 1).collect()
    block_rows = blocked.select("term").where(F.col("term").isNotNull()).limit(max_rows + 1).collect()
    if len(alias_rows) > max_rows or len(block_rows) > max_rows:
        return RuleTables(aliases, blocked)
    return SkillRules(
        aliases={r["alias"]: r["canonical"] for r in alias_rows},
        blocked=tuple(sorted({r["term"] for r in block_rows})),
    )


def skill_pieces(col: Column, separators: str = rules.SKILL_SEPARATORS) -> Column:
    """Raw skill text to trimmed, lower-cased, non-empty pieces (null gives [])."""
    pieces = F.split(F.coalesce(col, F.lit("")), separators)
    lowered = F.transform(pieces, lambda p: F.lower(strip_ws(p)))
    return F.filter(lowered, lambda p: p != F.lit(""))


def _literal_map(mapping: dict) -> Column:
    args = []
    for k in sorted(mapping):
        args += [F.lit(k), F.lit(mapping[k])]
    return F.create_map(*args)


def drop_blocked(pieces: Column, blocked) -> Column:
    if not blocked:
        return pieces
    blocked_arr = F.array(*[F.lit(t) for t in blocked])
    return F.filter(pieces, lambda p: ~F.array_contains(blocked_arr, p))


def canonical_name(piece: Column, aliases: dict) -> Column:
    """The alias target of a lower-cased piece, or its title-cased form."""
    if not aliases:
        return title_case(piece)
    return F.coalesce(F.try_element_at(_literal_map(aliases), piece), title_case(piece))


def skill_list(col: Column, skill_rules: SkillRules, min_length: int = rules.MIN_SKILL_LENGTH,
               separators: str = rules.SKILL_SEPARATORS) -> Column:
    """Raw skill text to the sorted, distinct list of canonical skill names."""
    pieces = drop_blocked(skill_pieces(col, separators), skill_rules.blocked)
    names = F.transform(pieces, lambda p: canonical_name(p, skill_rules.aliases))
    names = F.filter(names, lambda n: F.length(n) >= F.lit(min_length))
    return F.array_sort(F.array_distinct(names))


def has_any(list_col: Column, names) -> Column:
    """True when the list holds any of ``names`` exactly; never null."""
    return F.coalesce(F.arrays_overlap(list_col, F.array(*[F.lit(n) for n in names])), F.lit(False))

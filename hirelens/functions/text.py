"""Text expressions: missing-value tokens, Unicode trimming, title case."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens import rules


def null_if_token(col: Column, tokens=rules.NA_TOKENS) -> Column:
    """Null when the whole value equals one of ``tokens`` (exact, untrimmed)."""
    return F.when(~col.isin(list(tokens)), col)


def strip_ws(col: Column, chars: str = rules.WHITESPACE) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spaces.

    Spark's character-set trim walks through the whole text, so only texts that
    begin or end with white space go through it."""
    at_edge = lambda at: F.substring(col, at, 1).isin(list(chars))
    return F.when(at_edge(1) | at_edge(-1), F.trim(col, F.lit(chars))).otherwise(col)


def clean_text(col: Column, empty_tokens=rules.EMPTY_TOKENS) -> Column:
    """Strip white space, then null the values that mean "missing".

    As functions over a one-element array, so that each step is computed once
    and tables of many text columns don't compile to methods too long to be
    optimised."""
    drop_empty = lambda text: F.when(~text.isin(list(empty_tokens)), text)
    return F.get(F.transform(F.transform(F.array(col), lambda text: strip_ws(text)), drop_empty), 0)


def title_case(col: Column) -> Column:
    """Title case as Python's ``str.title``: every run of letters starts upper
    case and continues lower case; other characters are kept as they are.

    ``'scikit-learn'`` gives ``'Scikit-Learn'``, ``'node.js'`` gives
    ``'Node.Js'`` (``initcap`` capitalises only after spaces)."""
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.array_join(cased, "")

"""Word patterns and small column helpers shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words as runs of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Words as runs of ASCII letters, digits and every character beyond ASCII.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_PLAIN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def whole_text(text) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def unit_interval(*columns) -> Column:
    """A repeatable number in (0, 1) drawn from the hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once; inside other functions of arrays it would be computed for each entry."""
    return F.transform(F.array(value), use)[0]


def in_parts(values: Column, part: int = 256) -> Column:
    """An array cut into arrays of ``part`` entries; an empty one gives one empty part."""
    last = F.greatest(F.floor((F.size(values) - 1) / part), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * part + 1, F.lit(part)))


def running_sum(numbers: Column) -> Column:
    """Sums up to and including each entry of an array of integers.

    An aggregate copies the array it builds at each step, so long arrays are
    summed in parts, which are then moved by the sums of the parts before.
    """
    last = lambda sums: F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))
    summed = lambda xs: F.aggregate(xs, F.array().cast("array<int>"), lambda sums, x: F.concat(sums, F.array(last(sums) + x)))
    moved = lambda parts: F.zip_with(parts, F.concat(F.array(F.lit(0)), summed(F.transform(parts, last))),
                                     lambda p, before: F.transform(F.coalesce(p, F.array().cast("array<int>")), lambda x: x + before))
    return F.flatten(once(once(numbers, lambda xs: F.transform(in_parts(xs), summed)), moved))

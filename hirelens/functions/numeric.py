"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round as NumPy does: scale by 10**digits, round half to even, scale back.

    Spark's ``round`` rounds half up and ``bround`` rounds the exact binary
    value; both differ from the scale-and-round result on some ties."""
    if digits == 0:
        return F.rint(col)
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_plain_number(col: Column) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    return F.when(col.rlike(PLAIN_NUMBER), col.try_cast("double"))

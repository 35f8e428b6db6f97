"""Salary expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens import rules
from hirelens.functions.numeric import parse_plain_number


def annualize(amount: Column, hourly_below: float = rules.HOURLY_BELOW,
              hours_per_year: float = rules.HOURS_PER_YEAR) -> Column:
    """Amounts below ``hourly_below`` are hourly rates; scale them to a year."""
    return F.when(amount < F.lit(hourly_below), amount * F.lit(hours_per_year)).otherwise(amount)


def within_bounds(amount: Column, bounds=rules.SALARY_BOUNDS) -> Column:
    """Keep the amount inside [low, high], both included; null otherwise."""
    low, high = bounds
    return F.when((amount >= F.lit(low)) & (amount <= F.lit(high)), amount)


def clean_midpoint(text: Column, bounds=rules.SALARY_BOUNDS) -> Column:
    """Salary text to a cleaned annual number."""
    return within_bounds(annualize(parse_plain_number(text)), bounds)


def salary_band(amount: Column, bands=rules.SALARY_BANDS) -> Column:
    """Right-closed band label; null outside (0, last edge] and for null."""
    expr = None
    for edge, label in bands:
        cond = amount <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(amount > F.lit(0.0), expr)


def band_order(band: Column, labels=rules.SALARY_BAND_LABELS) -> Column:
    """1-based position of a band label."""
    return F.array_position(F.array(*[F.lit(b) for b in labels]), band).cast("int")

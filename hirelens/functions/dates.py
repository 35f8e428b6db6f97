"""Date expressions. Dates stay ``DateType`` so the session time zone never shifts them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(col: Column) -> Column:
    """A ``yyyy-MM-dd`` text that is a real calendar date, else null."""
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def week_start(col: Column) -> Column:
    """The Monday on or before a date."""
    # dayofweek: Sunday 1 ... Saturday 7, so Monday maps to 0 days back.
    return F.date_sub(col, (F.dayofweek(col) + F.lit(5)) % F.lit(7))


def year_month(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")

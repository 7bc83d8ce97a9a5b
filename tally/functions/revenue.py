"""Column expressions for monthly revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def next_month(m: Column | str) -> Column:
    """The calendar month after ``m``."""
    return F.add_months(m, 1)


def previous_month(m: Column | str) -> Column:
    """The calendar month before ``m``."""
    return F.add_months(m, -1)


def age_months(later: Column, earlier: Column) -> Column:
    """Month component (0 to 11) of the gap between two month starts.

    Whole years are dropped, as a calendar ``age`` split into years and months
    would report them: a gap of 12 months gives 0, 13 gives 1.
    """
    return F.pmod(F.months_between(later, earlier).cast("int"), F.lit(12))

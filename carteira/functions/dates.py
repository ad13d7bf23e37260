"""Date and time expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (negative when end is earlier).

    From 23:00 to the next midnight gives 0, the reverse gives -1; calendar-day differences
    (``datediff``) would give 1 and -1.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(ts.cast("date"), "month")

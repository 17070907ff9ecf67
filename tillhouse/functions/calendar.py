"""Date and time-of-day expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods of the day by hour: night 0-5, morning 6-11, afternoon 12-17, evening 18-23.
DAY_PARTS = [("night", 0, 5), ("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 23)]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_part(hour: Column | str) -> Column:
    h = _c(hour)
    expr = None
    for name, lo, hi in DAY_PARTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def month_start(col: Column | str) -> Column:
    return F.trunc(_c(col), "month")


def iso_weekday(col: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_c(col)) + 1).cast("int")


def minute_of_day(ts: Column | str) -> Column:
    t = _c(ts)
    return (F.hour(t) * 60 + F.minute(t)).cast("int")


def days_between(end: Column | str, start: Column | str) -> Column:
    """end - start in calendar days."""
    return F.datediff(_c(end), _c(start))


def weekday_count(start: Column, end: Column, weekday: Column) -> Column:
    """Number of dates in [start, end] whose ISO weekday is `weekday` (1-7)."""
    start_wd = iso_weekday(start)
    first = F.date_add(start, ((weekday - start_wd + 7) % 7).cast("int"))
    return F.when(first > end, F.lit(0)).otherwise(
        F.floor(F.datediff(end, first) / 7) + 1).cast("bigint")

"""Calendar spines: every day (or month) of a range for every entity.

Bounds are computed first as one-row aggregates; the spine is then generated
per entity row with `sequence`, in parallel, so no cross join is planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, col: str | Column) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest value of a date column (one aggregate row)."""
    c = F.col(col) if isinstance(col, str) else col
    row = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    return row["lo"], row["hi"]


def dates_for(entities: DataFrame, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """Each entity row repeated for every day of [start, end]."""
    return entities.withColumn(
        name, F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))))


def months_for(entities: DataFrame, start: dt.date, end: dt.date, name: str = "month") -> DataFrame:
    """Each entity row repeated for the first day of every month of [start, end]."""
    first = start.replace(day=1)
    last = end.replace(day=1)
    return entities.withColumn(
        name, F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))))


def clipped_days(start: Column, end: Column) -> Column:
    """Length of [start, end) in days, 0 when empty."""
    return F.greatest(F.datediff(end, start), F.lit(0))

"""Before-and-after comparison around a change of a versioned attribute.

For every version after the first, the change date is its valid_from.  The
window before it is [change - days, change), starting no earlier than the
previous version and the observed range; the window after it is
[change, change + days), ending at the version's end and the observed range.
Facts are first reduced to entity-days, so the range match joins a handful of
versions per entity with at most one row per entity and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.spine import clipped_days


def change_windows(versions: DataFrame, id_col: str, attrs: Sequence[str], days: int,
                   observed: tuple[dt.date | None, dt.date | None]) -> DataFrame:
    """Versions after the first, with old_<attr> and the two clipped windows:
    b_start, b_end, a_start, a_end (half-open) and days_before, days_after."""
    w = Window.partitionBy(id_col).orderBy("valid_from")
    lo, hi = observed
    obs_lo = F.lit(lo) if lo is not None else F.lit(None).cast("date")
    obs_end = F.date_add(F.lit(hi), 1) if hi is not None else F.lit(None).cast("date")
    out = versions.select(
        "*", F.lag("valid_from").over(w).alias("prev_from"),
        *[F.lag(a).over(w).alias(f"old_{a}") for a in attrs])
    out = out.filter(F.col("version_no") > 1)
    change = F.col("valid_from")
    b_start = F.greatest(F.date_sub(change, days), F.col("prev_from"), obs_lo)
    b_end = F.least(change, obs_end)
    a_start = F.greatest(change, obs_lo)
    a_end = F.least(F.date_add(change, days), F.coalesce(F.col("valid_to"), F.date_add(change, days)),
                    obs_end)
    out = (out.withColumn("b_start", b_start).withColumn("b_end", b_end)
           .withColumn("a_start", a_start).withColumn("a_end", a_end))
    no_range = F.lit(lo is None)
    return (out.withColumn("days_before", F.when(no_range, 0)
                           .otherwise(clipped_days(F.col("b_start"), F.col("b_end"))).cast("int"))
            .withColumn("days_after", F.when(no_range, 0)
                        .otherwise(clipped_days(F.col("a_start"), F.col("a_end"))).cast("int")))


def sums_in_windows(windows: DataFrame, key_col: str, id_col: str, daily: DataFrame,
                    date_col: str, measures: dict[str, Column]) -> DataFrame:
    """Per window key, the sums of `measures` (over `daily`, an entity-day table)
    on the before days (<name>_before) and after days (<name>_after).  Every
    window row is kept; sums over no days are null."""
    w = windows.select(key_col, id_col, "b_start", "b_end", "a_start", "a_end")
    d = F.col(date_col)
    in_b = (d >= F.col("b_start")) & (d < F.col("b_end"))
    in_a = (d >= F.col("a_start")) & (d < F.col("a_end"))
    joined = w.join(daily, (w[id_col] == daily[id_col]) & (in_b | in_a), "left")
    aggs = []
    for name, expr in measures.items():
        aggs.append(F.sum(F.when(in_b, expr)).alias(f"{name}_before"))
        aggs.append(F.sum(F.when(in_a, expr)).alias(f"{name}_after"))
    return joined.groupBy(w[key_col]).agg(*aggs)


def per_day(total: Column, days: Column) -> Column:
    return F.when(days > 0, total.cast("double") / days)

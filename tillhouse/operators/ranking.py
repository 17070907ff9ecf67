"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_dense_rank(df: DataFrame, value: str, into: str, ranges: int | None = None) -> DataFrame:
    """Add `into`: the dense rank of the numbers in `value`, smallest first and nulls last.

    The values are cut into `ranges` of about as many rows each (as many as the
    session has shuffle partitions).  A rank is the number of distinct values in
    earlier ranges plus the rank within its own range.  `df` is read three
    times, so it should be a stored table.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    bounds = sorted(set(df.agg(F.percentile_approx(value, shares, 10 * ranges)).first()[0] or []))
    rank_range = F.when(F.col(value).isNull(), len(bounds) + 1).otherwise(
        F.size(F.filter(F.lit(bounds) if bounds else F.array().cast("array<double>"), lambda bound: bound <= F.col(value))))
    inside = F.dense_rank().over(Window.partitionBy("_range").orderBy(value))
    ranked = df.withColumn("_range", rank_range).withColumn("_inside", inside)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    starts = ranked.groupBy("_range").agg(F.max("_inside").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (ranked.join(starts, "_range").withColumn(into, (F.col("_start") + F.col("_inside")).cast("int"))
            .drop("_range", "_inside", "_start"))

"""Multidimensional building blocks: hierarchy rollups, cubes and drill-across.

Subtotal rows carry null in their rolled-up columns; the level column tells a
subtotal's null from a null value of the dimension itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_levels(df: DataFrame, hierarchy: Sequence[str], aggs: Sequence[Column],
                  level_name: str = "rollup_level") -> DataFrame:
    """Subtotals along `hierarchy` (coarsest first) down to a grand total.
    The level counts the rolled-up columns: 0 for the finest rows."""
    level = sum((F.grouping(c).cast("int") for c in hierarchy[1:]), F.grouping(hierarchy[0]).cast("int"))
    return df.rollup(*hierarchy).agg(level.alias(level_name), *aggs)


def cube_levels(df: DataFrame, dims: Sequence[str], aggs: Sequence[Column],
                level_name: str = "grouping_level") -> DataFrame:
    """Totals for every subset of `dims`; the level is Spark's grouping id
    (bit set per rolled-up column, the first column the highest bit)."""
    return df.cube(*dims).agg(F.grouping_id(*dims).cast("int").alias(level_name), *aggs)


def drill_across(parts: Sequence[DataFrame], keys: Sequence[str], zero: dict[str, Column]) -> DataFrame:
    """Line up facts already aggregated to the same conformed keys with full
    outer joins; measures missing on one side take their `zero`."""
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, list(keys), "full_outer")
    return out.select(*keys, *[F.coalesce(F.col(c), z).alias(c) for c, z in zero.items()])

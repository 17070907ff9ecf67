"""Joins to dimensions: code lookups and as-of joins.

No join names its strategy: adaptive execution broadcasts a side by its
measured size and splits skewed keys, and every run reads the current sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_as_of(fact: DataFrame, versions: DataFrame, fact_id: str, version_id: str,
               fact_date: str, take: Sequence[str], prefix: str = "_v_") -> DataFrame:
    """Left join each fact row to the version of its entity valid on `fact_date`.

    Versions cover [valid_from, valid_to), the current one open-ended; a fact
    dated on the day of a change takes the new version.  The equality on the
    entity id keeps this a hash or sort-merge join with a range filter, never a
    nested loop.  Columns of `take` are added to the fact (null when no version
    covers the date).
    """
    v = versions.select(
        F.col(version_id).alias(f"{prefix}id"),
        F.col("valid_from").alias(f"{prefix}from"),
        F.col("valid_to").alias(f"{prefix}to"),
        *[F.col(c).alias(f"{prefix}{c}") for c in take])
    cond = ((F.col(fact_id) == F.col(f"{prefix}id"))
            & (F.col(f"{prefix}from") <= F.col(fact_date))
            & (F.col(f"{prefix}to").isNull() | (F.col(fact_date) < F.col(f"{prefix}to"))))
    joined = fact.join(v, cond, "left")
    return joined.select(*fact.columns, *[F.col(f"{prefix}{c}").alias(c) for c in take])


def lookup_or_unknown(fact: DataFrame, mapping: DataFrame, on: str | Sequence[str],
                      value: str, unknown: int | Column) -> DataFrame:
    """Left join to a mapping unique on `on`; unmatched rows get `unknown`."""
    joined = fact.join(mapping, on, "left")
    fill = unknown if isinstance(unknown, Column) else F.lit(unknown)
    return joined.withColumn(value, F.coalesce(F.col(value), fill.cast(mapping.schema[value].dataType)))

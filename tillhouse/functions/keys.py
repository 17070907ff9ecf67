"""Surrogate keys of versioned dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Version keys are natural_id * 10^8 + yyyymmdd of the version's first day, so a
# key is stable across reloads and tells its entity and start at a glance.
VERSION_KEY_FACTOR = 100_000_000
UNKNOWN_KEY = -1
NO_PROMOTION = -2


def yyyymmdd(col: Column | str) -> Column:
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def version_key(id_col: Column | str, date_col: Column | str) -> Column:
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    return (i.cast("bigint") * F.lit(VERSION_KEY_FACTOR) + yyyymmdd(date_col)).cast("bigint")

"""Versioned (type 2) dimensions built from full-state change logs.

A change log holds one row per recorded state of an entity.  The history keeps
a version per run of equal tracked attributes:

* rows are ordered by effective date, then by their sequence number, and of
  several rows on one day only the last counts;
* a version starts on the entity's first day and on every later day whose
  tracked attributes differ, null-safely, from the version in force, so rows
  that change nothing add no version and A, B, A gives three;
* a version is valid on [valid_from, valid_to), valid_to being the next
  version's start and null for the current one;
* untracked attributes carry the entity's latest values in every version.

The day reduction is a hash aggregate (partial aggregation before the shuffle),
so even an entity with a huge log leaves at most one row per day for the
window that follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_KEY, version_key


def last_state_per_day(changes: DataFrame, id_col: str, tracked: Sequence[str],
                       date_col: str = "effective_date", seq_col: str = "change_seq") -> DataFrame:
    """One row per entity and day: the tracked values of the day's last row."""
    return (changes.groupBy(id_col, date_col)
            .agg(F.max_by(F.struct(*tracked), F.col(seq_col)).alias("_state"))
            .select(id_col, date_col, *[F.col(f"_state.{c}").alias(c) for c in tracked]))


def version_starts(day_states: DataFrame, id_col: str, tracked: Sequence[str],
                   date_col: str = "effective_date") -> DataFrame:
    """Versions with valid_from, valid_to, version_no and is_current."""
    w = Window.partitionBy(id_col).orderBy(date_col)
    changed = F.lag(date_col).over(w).isNull()
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = day_states.withColumn("_starts", changed).filter("_starts")
    return starts.select(
        id_col,
        F.row_number().over(w).cast("int").alias("version_no"),
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(w).alias("valid_to"),
        *tracked,
    ).withColumn("is_current", F.col("valid_to").isNull())


def latest_values(changes: DataFrame, id_col: str, columns: Sequence[str],
                  date_col: str = "effective_date", seq_col: str = "change_seq") -> DataFrame:
    """Per entity, the given columns of its latest row by date, then sequence."""
    return (changes.groupBy(id_col)
            .agg(F.max_by(F.struct(*columns), F.struct(date_col, seq_col)).alias("_latest"))
            .select(id_col, *[F.col(f"_latest.{c}").alias(c) for c in columns]))


def build_history(changes: DataFrame, id_col: str, key_col: str, tracked: Sequence[str],
                  untracked: Sequence[str], columns: Sequence[str],
                  unknown: dict | None = None) -> DataFrame:
    """Full history of every entity in `changes`, plus an optional unknown member.

    `columns` fixes the output order; `unknown` gives the unknown member's
    non-null values (its key is -1, version 0 and it is current).
    """
    versions = version_starts(last_state_per_day(changes, id_col, tracked), id_col, tracked)
    if untracked:
        versions = versions.join(latest_values(changes, id_col, untracked), id_col)
    versions = versions.withColumn(key_col, version_key(id_col, "valid_from"))
    out = versions.select(*columns)
    if unknown is not None:
        out = out.unionByName(unknown_member(out, key_col, id_col, unknown))
    return out


def unknown_member(dim: DataFrame, key_col: str, id_col: str, values: dict) -> DataFrame:
    """One row typed like `dim`: key -1, id -1, version 0, current, given values, rest null."""
    fixed = {key_col: UNKNOWN_KEY, id_col: UNKNOWN_KEY, "version_no": 0, "is_current": True, **values}
    spark = dim.sparkSession
    row = spark.range(1).select(*[
        (F.lit(fixed[f.name]) if f.name in fixed else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields])
    return row


def apply_change_batch(stored_dim: DataFrame, stored_log: DataFrame, batch: DataFrame,
                       id_col: str, natural_key: Sequence[str], rebuild) -> tuple[DataFrame, DataFrame]:
    """Fold a batch of change rows into a stored history.

    Only entities present in the batch are rebuilt, from the merged raw log:
    a row that changed nothing may become a change once an earlier row arrives,
    so history is always derived from the log, never patched.  Entities outside
    the batch keep their stored rows.  Re-applying a batch changes nothing,
    since the merged log is the same.

    Returns (new_dim, new_log).  `rebuild` maps a change log to versions
    without the unknown member.
    """
    touched = batch.select(id_col).distinct()
    log = stored_log.unionByName(batch).dropDuplicates(list(natural_key))
    rebuilt = rebuild(log.join(touched, id_col, "left_semi"))
    kept = stored_dim.join(touched, id_col, "left_anti")
    return kept.unionByName(rebuilt), log

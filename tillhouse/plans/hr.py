"""HR exports: cleaning, the two de-duplication rules, quarantine and audit.

Both exports arrive as text.  Every distinct line (source_file, line_no) lands
in exactly one class:

* ``bad_key``   the employee id is not ASCII digits, or the date is not a real
  'YYYY-MM-DD' date, after trimming;
* ``duplicate`` another line of the same employee and day wins: for absences
  the first line in (source_file, line_no) order, for misconduct the last;
* ``anomaly``   the winner fails a content check (unknown employee, hours
  outside (0, 24], blank code); no other line is promoted in its place;
* ``loaded``    everything else.

Winners are found by an aggregate of (file, line) per employee-day, which
combines partially before the shuffle, and lines are matched back to them by
an equi-join that adaptive execution splits when one employee-day is hot.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import code_text, decimal_text, digits_id, iso_date
from tillhouse.plans.facts import home_stores

LINE_KEY = ["source_file", "line_no"]


@dataclass(frozen=True)
class HrExport:
    """How one HR export is cleaned and which entry of an employee-day wins."""

    name: str
    date_field: str
    keep: str  # "first" or "last"
    raw_fields: list[str]
    parsed: dict[str, Column] = field(hash=False, compare=False, default_factory=dict)
    # Content checks of a winner, in order: (detail, failing condition).
    checks: list[tuple[str, Column]] = field(hash=False, compare=False, default_factory=list)


def absence_export() -> HrExport:
    return HrExport(
        name="absence", date_field="absence_date", keep="first",
        raw_fields=["employee_id", "absence_date", "hours", "category"],
        parsed={"hours": decimal_text("hours").alias("hours"),
                "category": code_text("category").alias("category")},
        checks=[("unknown_employee", F.col("_known").isNull()),
                ("hours", F.col("p_hours").isNull() | (F.col("p_hours") <= 0)
                 | (F.col("p_hours") > 24)),
                ("category", F.col("p_category").isNull())])


def misconduct_export() -> HrExport:
    return HrExport(
        name="misconduct", date_field="incident_date", keep="last",
        raw_fields=["employee_id", "incident_date", "misconduct_type", "decision"],
        parsed={"misconduct_type": code_text("misconduct_type").alias("misconduct_type"),
                "decision": code_text("decision").alias("decision")},
        checks=[("unknown_employee", F.col("_known").isNull()),
                ("misconduct_type", F.col("p_misconduct_type").isNull())])


def parse_lines(rows: DataFrame, spec: HrExport) -> DataFrame:
    """Distinct lines with raw fields (r_*), parsed fields (p_*) and keys.

    Copies of a line agree in every column, so other columns, such as long notes, are never read.
    """
    lines = rows.select(*LINE_KEY, *spec.raw_fields).distinct()
    return lines.select(
        *LINE_KEY,
        *[F.col(c).alias(f"r_{c}") for c in spec.raw_fields],
        digits_id("employee_id").alias("p_employee_id"),
        iso_date(spec.date_field).alias("p_date"),
        *[expr.alias(f"p_{name}") for name, expr in spec.parsed.items()])


def classify(rows: DataFrame, staff_changes: DataFrame, spec: HrExport) -> DataFrame:
    """Every distinct line with `reason` (loaded, bad_key, duplicate, anomaly),
    `detail`, `entries` (lines of its employee-day) and raw and parsed fields."""
    lines = parse_lines(rows, spec)
    good = F.col("p_employee_id").isNotNull() & F.col("p_date").isNotNull()
    bad = lines.filter(~good).select(
        "*", F.lit("bad_key").alias("reason"),
        F.when(F.col("p_employee_id").isNull(), F.lit("employee_id"))
        .otherwise(F.lit(spec.date_field)).alias("detail"),
        F.lit(None).cast("bigint").alias("entries"))
    valid = lines.filter(good)
    pick = F.min if spec.keep == "first" else F.max
    winners = (valid.groupBy("p_employee_id", "p_date")
               .agg(pick(F.struct(*LINE_KEY)).alias("_win"), F.count("*").alias("entries")))
    known = (staff_changes.select(F.col("employee_id").alias("p_employee_id")).distinct()
                              .withColumn("_known", F.lit(True)))
    matched = (valid.join(winners, ["p_employee_id", "p_date"])
               .join(known, "p_employee_id", "left"))
    is_winner = (F.col("_win.source_file") == F.col("source_file")) & (F.col("_win.line_no") == F.col("line_no"))
    failing = None
    for detail, cond in spec.checks:
        failing = F.when(cond, F.lit(detail)) if failing is None else failing.when(cond, F.lit(detail))
    classified = matched.select(
        *lines.columns,
        F.when(~is_winner, F.lit("duplicate")).when(failing.isNotNull(), F.lit("anomaly"))
        .otherwise(F.lit("loaded")).alias("reason"),
        F.when(is_winner, failing).alias("detail"),
        "entries")
    return classified.unionByName(bad)


def loaded_fact(classified: DataFrame, staff_changes: DataFrame, spec: HrExport) -> DataFrame:
    """Loaded lines as fact rows with the employee's home store."""
    loaded = classified.filter(F.col("reason") == "loaded")
    out = loaded.select(
        F.col("p_employee_id").alias("employee_id"), F.col("p_date").alias(spec.date_field),
        *[F.col(f"p_{name}").alias(name) for name in spec.parsed], *LINE_KEY)
    out = out.join(home_stores(staff_changes), "employee_id", "left")
    return out.select("employee_id", spec.date_field, *spec.parsed, "home_store_id", *LINE_KEY)


def with_notes(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """Loaded misconduct lines with the `notes` of their source line, after `decision`.

    The lines to load are chosen first, so notes move once, and only those of chosen lines are kept.
    """
    notes = rows.select(*LINE_KEY, "notes").join(fact.select(*LINE_KEY), LINE_KEY, "left_semi").dropDuplicates(LINE_KEY)
    columns = fact.columns
    at = columns.index("decision") + 1
    return fact.join(notes, LINE_KEY, "left").select(*columns[:at], "notes", *columns[at:])


def quarantine(classified: DataFrame, spec: HrExport) -> DataFrame:
    """Rejected lines with reason, detail and raw field text."""
    return classified.filter(F.col("reason") != "loaded").select(
        *LINE_KEY, "reason", "detail", *[F.col(f"r_{c}").alias(c) for c in spec.raw_fields])


def chosen_entries(classified: DataFrame, spec: HrExport) -> DataFrame:
    """The winning line of every employee-day with a valid key, whatever its content."""
    win = classified.filter(F.col("reason").isin("loaded", "anomaly"))
    return win.select(
        F.col("p_employee_id").alias("employee_id"), F.col("p_date").alias(spec.date_field),
        *LINE_KEY, *[F.col(f"p_{n}").alias(n) for n in spec.parsed], "entries")


def audit_counts(rows: DataFrame, classified: DataFrame, source: str) -> DataFrame:
    """Distinct lines of the source's `rows`, counted apart from their
    classification, and the count of each class for one source."""
    r = F.col("reason")
    classes = ["loaded", "bad_key", "duplicate", "anomaly"]
    read = rows.select(*LINE_KEY).distinct().agg(F.count("*").alias("lines_read"), *[F.lit(0).cast("bigint").alias(c) for c in classes])
    counted = classified.agg(
        F.lit(0).cast("bigint").alias("lines_read"),
        F.count_if(r == "loaded").alias("loaded"),
        F.count_if(r == "bad_key").alias("bad_key"),
        F.count_if(r == "duplicate").alias("duplicate"),
        F.count_if(r == "anomaly").alias("anomaly"))
    return (read.unionByName(counted).agg(*[F.sum(c).alias(c) for c in ["lines_read", *classes]])
            .select(F.lit(source).alias("source"), "*"))


class ReconciliationError(RuntimeError):
    """Raised when an HR source's class counts do not add up."""


def check_audit(audit: DataFrame) -> list:
    """Collect the (tiny) audit table and fail on any mismatch."""
    rows = audit.collect()
    for row in rows:
        if row["lines_read"] != row["loaded"] + row["bad_key"] + row["duplicate"] + row["anomaly"]:
            raise ReconciliationError(f"HR source {row['source']} does not reconcile: {row.asDict()}")
    return rows

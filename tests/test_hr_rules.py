"""The two stated de-duplication rules and the classification of HR lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillhouse.plans import hr
from tillhouse.sources.tables import SCHEMAS

STAFF = [(10, 1, "2020-01-01", "x", 5, "single", "2020-01-01"), (11, 1, "2020-01-01", "y", 6, None, "2020-01-01")]


def staff(spark):
    rows = [(e, s, dt.date.fromisoformat(d), n, h, m, dt.date.fromisoformat(hd)) for e, s, d, n, h, m, hd in STAFF]
    return spark.createDataFrame(rows, SCHEMAS["staff_changes"])


def absence(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["absence_rows"])


def misconduct(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["misconduct_rows"])


def classes(spark, rows, spec):
    df = absence(spark, rows) if spec.name == "absence" else misconduct(spark, rows)
    c = hr.classify(df, staff(spark), spec)
    return {(r["source_file"], r["line_no"]): (r["reason"], r["detail"]) for r in c.collect()}


def test_first_absence_wins(spark):
    got = classes(spark, [("a.csv", 2, "10", "2023-01-02", "4", "sick"),
                          ("a.csv", 3, "10", "2023-01-02", "8", "sick")], hr.absence_export())
    assert got == {("a.csv", 2): ("loaded", None), ("a.csv", 3): ("duplicate", None)}


def test_last_misconduct_wins(spark):
    got = classes(spark, [("a.csv", 2, "10", "2023-01-02", "lateness", "warning", None),
                          ("a.csv", 3, "10", "2023-01-02", "theft", "warning", None)], hr.misconduct_export())
    assert got == {("a.csv", 2): ("duplicate", None), ("a.csv", 3): ("loaded", None)}


def test_order_across_files(spark):
    a = classes(spark, [("02.csv", 2, "10", "2023-01-02", "4", "sick"), ("01.csv", 9, "10", "2023-01-02", "8", "sick")],
                hr.absence_export())
    assert a[("01.csv", 9)][0] == "loaded"
    m = classes(spark, [("02.csv", 2, "10", "2023-01-02", "theft", "x", None),
                        ("01.csv", 9, "10", "2023-01-02", "lateness", "x", None)], hr.misconduct_export())
    assert m[("02.csv", 2)][0] == "loaded"


def test_two_employees_on_one_day_are_both_kept(spark):
    got = classes(spark, [("a.csv", 2, "10", "2023-01-02", "4", "sick"), ("a.csv", 3, "11", "2023-01-02", "8", "sick")],
                  hr.absence_export())
    assert {v[0] for v in got.values()} == {"loaded"}


def test_anomalous_winner_is_not_replaced(spark):
    got = classes(spark, [("a.csv", 2, "10", "2023-01-02", "30", "sick"), ("a.csv", 3, "10", "2023-01-02", "8", "sick")],
                  hr.absence_export())
    assert got == {("a.csv", 2): ("anomaly", "hours"), ("a.csv", 3): ("duplicate", None)}


def test_cleaning_and_bad_keys(spark):
    rows = [("a.csv", 2, " 10\t", " 2023-01-02 ", " 4.5 ", " SICK "),
            ("a.csv", 3, "E10", "2023-01-03", "4", "sick"),
            ("a.csv", 4, "10", "2023-02-30", "4", "sick"),
            ("a.csv", 5, "10", "31/12/2023", "4", "sick"),
            ("a.csv", 6, None, "2023-01-04", "4", "sick"),
            ("a.csv", 7, "99", "2023-01-05", "4", "sick"),
            ("a.csv", 8, "10", "2023-01-06", "n/a", "sick"),
            ("a.csv", 9, "10", "2023-01-07", "4", "  "),
            ("a.csv", 9, "10", "2023-01-07", "4", "  ")]
    got = classes(spark, rows, hr.absence_export())
    assert got[("a.csv", 2)] == ("loaded", None)
    assert got[("a.csv", 3)] == ("bad_key", "employee_id")
    assert got[("a.csv", 4)] == ("bad_key", "absence_date")
    assert got[("a.csv", 5)] == ("bad_key", "absence_date")
    assert got[("a.csv", 6)] == ("bad_key", "employee_id")
    assert got[("a.csv", 7)] == ("anomaly", "unknown_employee")
    assert got[("a.csv", 8)] == ("anomaly", "hours")
    assert got[("a.csv", 9)] == ("anomaly", "category")
    fact = hr.loaded_fact(hr.classify(absence(spark, rows), staff(spark), hr.absence_export()), staff(spark),
                          hr.absence_export()).collect()
    assert [(float(r["hours"]), r["category"], r["home_store_id"]) for r in fact] == [(4.5, "sick", 5)]


def test_audit_reconciles(spark):
    rows = [("a.csv", 2, "10", "2023-01-02", "4", "sick"), ("a.csv", 3, "10", "2023-01-02", "8", "sick"),
            ("a.csv", 4, "x", "2023-01-02", "8", "sick"), ("a.csv", 5, "99", "2023-01-02", "8", "sick")]
    c = hr.classify(absence(spark, rows), staff(spark), hr.absence_export())
    source = absence(spark, rows)
    row = hr.check_audit(hr.audit_counts(source, c, "absence"))[0]
    assert (row["lines_read"], row["loaded"], row["bad_key"], row["duplicate"], row["anomaly"]) == (4, 1, 1, 1, 1)
    with pytest.raises(hr.ReconciliationError):
        hr.check_audit(hr.audit_counts(source, c.filter(F.col("line_no") != 4), "absence"))


def test_a_line_break_after_an_id_is_a_bad_key(spark):
    rows = [("a.csv", 2, "10\n", "2023-01-02", "4", "sick"), ("a.csv", 3, "10", "2023-01-02\n", "4", "sick")]
    found = hr.classify(absence(spark, rows), staff(spark), hr.absence_export()).collect()
    assert {r["reason"] for r in found} == {"bad_key"}


def test_result_does_not_depend_on_partitioning(spark):
    rows = [("f%02d.csv" % (i % 7), i, str(10 + i % 2), "2023-01-%02d" % (1 + i % 5), str(1 + i % 9), "sick")
            for i in range(2, 300)]
    df = absence(spark, rows)
    one = hr.classify(df.coalesce(1), staff(spark), hr.absence_export())
    many = hr.classify(df.repartition(13), staff(spark), hr.absence_export())
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))

"""Batch-by-batch and streaming loads end equal to full loads, and survive
stops, restarts and repeated deliveries."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillhouse.plans import incremental
from tillhouse.plans.facts import SALES_COLUMNS, sales_fact, scan_lines
from tillhouse.plans.incremental import apply_scan_batches, stored_sales_fact, upsert_members
from tillhouse.plans.stored import SALES_STORED
from tillhouse.sinks import _mark_publishing, read_stored, write_full
from tillhouse.sources.tables import SCHEMAS
from tillhouse.streaming.absence import ingest_absence
from tillhouse.streaming.scans import hourly_store_sales, ingest_scans, too_late_by_store

T = dt.datetime
D = dt.date


def masters(spark):
    products = spark.createDataFrame(
        [(1, 1, D(2022, 1, 1), "000000000001", "Milk", "A", 1, "Dairy", Decimal("1.00")),
         (1, 2, D(2023, 1, 3), "000000000001", "Milk", "B", 1, "Dairy", Decimal("1.00")),
         (2, 1, D(2022, 1, 1), "000000000002", "Bread", "C", 2, "Bakery", Decimal("2.00"))],
        SCHEMAS["product_changes"])
    promotions = spark.createDataFrame(
        [(7, "P7", 1, "coupon", D(2023, 1, 2), D(2023, 1, 4), Decimal("0.10"))], SCHEMAS["promotions"])
    return products, promotions


def scans(spark):
    """Lines of three baskets; one is delivered twice, one three days late, one bar code is unknown."""
    def line(tx, no, ts, code, qty, exported):
        return (tx, no, 1, 11, 5, ts, code, qty, Decimal("1.50"), Decimal("1.50") * qty, Decimal("0.10"), exported)
    rows = [line(100, 1, T(2023, 1, 2, 9, 0), "000000000001", 2, T(2023, 1, 2, 9, 5)),
            line(100, 2, T(2023, 1, 2, 9, 1), "000000000002", 1, T(2023, 1, 2, 9, 5)),
            line(101, 1, T(2023, 1, 3, 10, 0), "999999999999", 1, T(2023, 1, 3, 10, 2)),
            line(101, 1, T(2023, 1, 3, 10, 0), "999999999999", 1, T(2023, 1, 3, 10, 2)),
            line(102, 1, T(2023, 1, 31, 23, 50), "000000000001", -1, T(2023, 2, 3, 8, 0)),
            line(103, 1, T(2023, 2, 1, 8, 0), "000000000002", 3, T(2023, 2, 1, 8, 1)),
            line(100, 2, T(2023, 1, 2, 9, 1), "000000000002", 1, T(2023, 2, 4, 0, 0))]
    return spark.createDataFrame(rows, SCHEMAS["pos_scans"])


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_batches_resume_and_repeat(spark, tmp_path):
    products, promotions = masters(spark)
    s = scans(spark)
    want = rows(sales_fact(s, products, promotions))
    target = str(tmp_path / "inc")
    assert apply_scan_batches(spark, s, products, promotions, target, batches_per_commit=1, max_batches=2) == 2
    assert apply_scan_batches(spark, s, products, promotions, target, batches_per_commit=1) == 3
    assert rows(stored_sales_fact(spark, target)) == want
    assert apply_scan_batches(spark, s, products, promotions, target) == 0
    other = str(tmp_path / "inc2")
    apply_scan_batches(spark, s, products, promotions, other, batches_per_commit=10)
    assert rows(stored_sales_fact(spark, other)) == want


def test_a_stop_while_months_are_replaced_loses_no_rows(spark, tmp_path):
    products, promotions = masters(spark)
    whole, target = str(tmp_path / "whole"), str(tmp_path / "stopped")
    apply_scan_batches(spark, scans(spark), products, promotions, whole)
    fact = read_stored(spark, f"{whole}/fact", SALES_STORED)
    january = F.col("sale_month") == D(2023, 1, 1)
    fact.where(~january).write.partitionBy("sale_month").parquet(f"{target}/fact")
    fact.where(january).write.partitionBy("sale_month").parquet(f"{target}/fact__staging")
    spark.read.parquet(f"{whole}/applied_batches").write.parquet(f"{target}/applied_batches")
    _mark_publishing(spark, f"{target}/fact", True)
    assert rows(stored_sales_fact(spark, target)) != rows(stored_sales_fact(spark, whole))
    assert apply_scan_batches(spark, scans(spark), products, promotions, target) == 0
    assert rows(stored_sales_fact(spark, target)) == rows(stored_sales_fact(spark, whole))


def test_rekeying_moves_affected_lines_without_joining_the_fact_to_itself(spark, tmp_path, monkeypatch):
    products, promotions = masters(spark)
    first = products.filter("change_seq = 1")
    store = incremental.HistoryStore(spark, str(tmp_path / "dim"), incremental.product_kind())
    store.initialize(first)
    versions = store.dimension().filter("product_id != -1")
    fact = str(tmp_path / "fact")
    write_full(incremental.keyed_sales(scan_lines(scans(spark)), first, promotions, versions), fact, ["sale_month"])
    plans, rewrite = [], incremental.rewrite_partitions

    def seen(session, contents, *args):
        plans.append(contents._jdf.queryExecution().optimizedPlan().toString())
        rewrite(session, contents, *args)

    monkeypatch.setattr(incremental, "rewrite_partitions", seen)
    incremental.rekey_sales(spark, fact, store, products.filter("change_seq = 2"), promotions)
    assert rows(read_stored(spark, fact, SALES_STORED).select(*SALES_COLUMNS)) == rows(sales_fact(scans(spark), products, promotions))
    assert not [line for line in plans[0].splitlines() if "Join" in line and "transaction_id" in line]


def land(spark, df, folder, tag):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_{tag}")
    import glob
    import os
    import shutil
    for i, f in enumerate(sorted(glob.glob(f"{folder}/_{tag}/*.parquet"))):
        shutil.copy(f, f"{folder}/landing/{tag}-{i}.parquet")
        os.utime(f"{folder}/landing/{tag}-{i}.parquet", None)


def test_scan_stream_stores_each_line_once_across_restarts(spark, tmp_path):
    products, promotions = masters(spark)
    s = scans(spark)
    (tmp_path / "landing").mkdir()
    day = F.to_date("exported_at")
    land(spark, s.filter(day <= "2023-01-31"), str(tmp_path), "a")
    args = (str(tmp_path / "landing"), products, promotions, str(tmp_path / "fact"), str(tmp_path / "ckpt"))
    first = ingest_scans(spark, *args)
    assert first.count() == 3
    land(spark, s.filter(day > "2023-01-31"), str(tmp_path), "b")
    final = ingest_scans(spark, *args)
    assert rows(final) == rows(sales_fact(s, products, promotions))
    assert rows(ingest_scans(spark, *args)) == rows(final)


def test_hourly_sales_accept_48_hours_late(spark, tmp_path):
    # Copies of a line are identical, so drop the later re-delivery built for the batch test.
    s = scans(spark).filter(F.col("exported_at") < F.lit(T(2023, 2, 4)))
    (tmp_path / "landing").mkdir()
    land(spark, s, str(tmp_path), "a")
    out = hourly_store_sales(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = {r["window_start"]: (r["units"], r["transactions"]) for r in out.collect()}
    assert got == {T(2023, 1, 2, 9): (3, 1), T(2023, 1, 3, 10): (1, 1), T(2023, 2, 1, 8): (3, 1)}
    assert [tuple(r) for r in too_late_by_store(spark, str(tmp_path / "out")).collect()] == [(1, 1)]
    # State is kept per transaction and per store and hour, not per line.
    assert sorted(p.name for p in (tmp_path / "ckpt/closed/state").iterdir() if p.name.isdigit()) == ["0", "1"]


def test_absence_extracts_keep_first_entry_across_files(spark, tmp_path):
    staff = spark.createDataFrame([(10, 1, D(2020, 1, 1), "x", 5, "single", D(2020, 1, 1))], SCHEMAS["staff_changes"])
    landing = tmp_path / "landing"
    (landing / "2023-01").mkdir(parents=True)
    (landing / "2023-02").mkdir(parents=True)
    (landing / "2023-01/e.csv").write_text("employee_id,absence_date,hours,category\n10,2023-01-05,30,sick\n"
                                           "10,2023-01-06,4,sick\n")
    args = (str(landing), staff, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    fact, quarantine = ingest_absence(spark, *args)
    assert fact.count() == 1 and quarantine.count() == 1
    (landing / "2023-02/e.csv").write_text("employee_id,absence_date,hours,category\n10,2023-01-05,8,sick\n"
                                           "10,2023-01-06,8,sick\n10,2023-02-01,8,sick\n")
    fact, quarantine = ingest_absence(spark, *args)
    assert sorted((r["absence_date"], float(r["hours"])) for r in fact.collect()) == [
        (D(2023, 1, 6), 4.0), (D(2023, 2, 1), 8.0)]
    assert sorted((r["source_file"], r["line_no"], r["reason"]) for r in quarantine.collect()) == [
        ("2023-01/e.csv", 2, "anomaly"), ("2023-02/e.csv", 2, "duplicate"), ("2023-02/e.csv", 3, "duplicate")]


def test_upsert_is_idempotent(spark):
    members = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "employee_id bigint, employee_name string, home bigint")
    updates = spark.createDataFrame(
        [(2, D(2024, 1, 1), 1, "b2", 7), (2, D(2024, 2, 1), 1, "b3", 8), (3, D(2024, 1, 1), 1, "c", 9)],
        "employee_id bigint, effective_date date, change_seq int, employee_name string, home bigint")
    once = upsert_members(members, updates, "employee_id", ["effective_date", "change_seq"], ["employee_name", "home"])
    twice = upsert_members(once, updates, "employee_id", ["effective_date", "change_seq"], ["employee_name", "home"])
    assert rows(once) == rows(twice) == [(1, "a", 5), (2, "b3", 8), (3, "c", 9)]


def test_absence_extracts_grouped_per_batch_give_the_same_result(spark, tmp_path):
    staff = spark.createDataFrame([(10, 1, D(2020, 1, 1), "x", 5, "single", D(2020, 1, 1))], SCHEMAS["staff_changes"])
    results = []
    for group in (1, 3):
        landing = tmp_path / f"landing{group}"
        for i, month in enumerate(["2023-01", "2023-02", "2023-03"]):
            (landing / month).mkdir(parents=True)
            (landing / month / "e.csv").write_text(
                "employee_id,absence_date,hours,category\n"
                f"10,2023-01-0{i + 1},4,sick\n10,2023-01-02,{i + 5},sick\n")
        fact, quarantine = ingest_absence(spark, str(landing), staff, str(tmp_path / f"out{group}"),
                                          str(tmp_path / f"ckpt{group}"), files_per_batch=group)
        results.append((rows(fact.drop("source_file")), rows(quarantine.drop("source_file"))))
    assert results[0] == results[1]


def test_many_small_absence_extracts_share_a_batch(spark, tmp_path):
    staff = spark.createDataFrame([(10, 1, D(2020, 1, 1), "x", 5, "single", D(2020, 1, 1))], SCHEMAS["staff_changes"])
    (tmp_path / "landing").mkdir()
    for i in range(1, 10):
        (tmp_path / f"landing/e{i}.csv").write_text(f"employee_id,absence_date,hours,category\n10,2023-01-0{i},4,sick\n10,2023-01-01,{i},sick\n")
    fact, quarantine = ingest_absence(spark, str(tmp_path / "landing"), staff, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert sorted((r["source_file"], r["line_no"]) for r in fact.collect()) == [(f"e{i}.csv", 2) for i in range(1, 10)]
    assert quarantine.count() == 9
    assert [p.name for p in (tmp_path / "ckpt/commits").iterdir() if p.name.isdigit()] == ["0"]

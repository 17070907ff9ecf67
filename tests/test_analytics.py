"""Hand-computed cases of the analytic operators, on small frames built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillhouse.operators.windows import change_windows
from tillhouse.plans import purchasing, sales
from tillhouse.plans.facts import SALES_COLUMNS, promotion_days

D = dt.date
SALES_SCHEMA = ("transaction_id bigint, line_no int, sale_date date, minute_of_day int, store_id bigint, "
                "channel_id bigint, employee_id bigint, product_id bigint, product_version_key bigint, "
                "promotion_id bigint, quantity int, gross_amount decimal(18,2), discount_amount decimal(18,2), "
                "net_amount decimal(18,2)")


def sales_rows(spark, rows):
    """rows: (transaction_id, product_id, quantity, minute_of_day)."""
    one, zero = Decimal("1.00"), Decimal("0.00")
    full = [(t, i, D(2023, 1, 1), m, 1, 10, None, p, -1, -2, q, one, zero, one) for i, (t, p, q, m) in enumerate(rows)]
    return spark.createDataFrame(full, SALES_SCHEMA).select(*SALES_COLUMNS)


def test_rank_tie_takes_lower_product_and_day_part_edges(spark):
    s = sales_rows(spark, [(1, 5, 2, 359), (2, 4, 2, 359), (3, 6, 1, 360), (4, 7, 1, 1439)])
    got = {(r["day_part"], r["rank_no"]): r["product_id"] for r in sales.top_by_day_part(s).collect()}
    assert got == {("night", 1): 4, ("night", 2): 5, ("morning", 1): 6, ("evening", 1): 7}


def test_promotion_lift_example(spark):
    # 12 units over 2 promoted days; 16 units over 8 other days, some empty.
    days = [D(2023, 1, d) for d in range(1, 11)]
    units = {D(2023, 1, 1): 6, D(2023, 1, 2): 6, D(2023, 1, 3): 8, D(2023, 1, 6): 8}
    grid = spark.createDataFrame([(1, d, units.get(d, 0)) for d in days], "product_id bigint, sale_date date, units bigint")
    promos = spark.createDataFrame([(9, "P", 1, "coupon", D(2023, 1, 1), D(2023, 1, 3), Decimal("0"))],
                                   "promotion_id bigint, promotion_code string, product_id bigint, promotion_type string, "
                                   "start_date date, end_date date, discount_rate decimal(4,2)")
    row = sales.promotion_lift(grid, promotion_days(promos)).first()
    assert (row["promoted_days"], row["promoted_units"], row["base_days"]) == (2, 12, 8)
    assert row["lift"] == pytest.approx(2.0)


def test_promotion_overlap_prefers_later_start(spark):
    promos = spark.createDataFrame(
        [(1, "a", 1, "coupon", D(2023, 1, 1), D(2023, 1, 10), Decimal("0")),
         (2, "b", 1, "ad", D(2023, 1, 5), D(2023, 1, 7), Decimal("0")),
         (3, "c", 1, "ad", D(2023, 1, 10), D(2023, 1, 12), Decimal("0"))],
        "promotion_id bigint, promotion_code string, product_id bigint, promotion_type string, start_date date, "
        "end_date date, discount_rate decimal(4,2)")
    chosen = {r["day"]: r["promotion_id"] for r in promotion_days(promos).collect()}
    assert chosen[D(2023, 1, 5)] == 2 and chosen[D(2023, 1, 7)] == 1 and chosen[D(2023, 1, 10)] == 3
    pairs = [tuple(r) for r in sales.promotion_overlaps(promos).collect()]
    assert pairs == [(1, 1, 2, D(2023, 1, 5), D(2023, 1, 7), 2)]


def test_lead_time_statistics(spark):
    rows = [(1, 1, 1, 7, 1, D(2023, 1, 1), D(2023, 1, 3), 2, "delivered", 1, 1),
            (2, 1, 1, 7, 1, D(2023, 1, 1), D(2023, 1, 5), 4, "delivered", 1, 1),
            (3, 1, 1, 7, 1, D(2023, 1, 1), None, None, "open", 1, 1),
            (4, 1, 1, 7, 1, D(2023, 1, 4), D(2023, 1, 1), -3, "invalid", 1, 1)]
    df = spark.createDataFrame(rows, "order_id bigint, line_no int, store_id bigint, vendor_id bigint, "
                                     "product_id bigint, order_date date, delivery_date date, lead_days int, "
                                     "delivery_status string, quantity int, cost_amount int")
    row = purchasing.lead_time_stats(df).first()
    assert (row["lines"], row["open_lines"], row["invalid_lines"], row["mean_lead"]) == (4, 1, 1, 3.0)
    assert row["median_lead"] == 3.0 and row["max_lead"] == 4 and row["efficiency_rank"] == 1


def test_clipped_before_and_after_windows(spark):
    # 10 observed days before a change, 90 after it.
    versions = spark.createDataFrame(
        [(1, 1, D(2023, 1, 1), D(2023, 1, 11)), (1, 2, D(2023, 1, 11), None)],
        "product_id bigint, version_no int, valid_from date, valid_to date").withColumn("brand", F.lit("x"))
    w = change_windows(versions, "product_id", ["brand"], 90, (D(2022, 12, 1), D(2023, 6, 30))).first()
    assert (w["days_before"], w["days_after"]) == (10, 90)


def test_empty_sales_give_empty_reports(spark):
    s = spark.createDataFrame([], SALES_SCHEMA)
    assert sales.daily_store_product_sales(s).count() == 0
    assert sales.top_by_day_part(s).count() == 0
    assert sales.weekday_hour_profile(s, (None, None)).count() == 168


def test_split_overtime_entries_add_up(spark):
    from tillhouse.plans.facts import classify_overtime, overtime_fact
    from tillhouse.sources.tables import SCHEMAS
    staff = spark.createDataFrame([(10, 1, D(2020, 1, 1), "x", 5, "single", D(2020, 1, 1))], SCHEMAS["staff_changes"])
    rows = spark.createDataFrame(
        [("w.xlsx", "S", 2, 10, D(2023, 1, 2), 1.5, None), ("w.xlsx", "S", 3, 10, D(2023, 1, 2), 2.0, "A"),
         ("w.xlsx", "S", 3, 10, D(2023, 1, 2), 2.0, "A"), ("w.xlsx", "S", 4, 10, D(2023, 1, 3), 30.0, None),
         ("w.xlsx", "S", 5, 99, D(2023, 1, 3), 2.0, None), ("w.xlsx", "S", 6, None, D(2023, 1, 3), 2.0, None)],
        SCHEMAS["overtime_rows"])
    fact = overtime_fact(rows, staff).collect()
    assert [(r["work_date"], r["hours"], r["entries"], r["home_store_id"]) for r in fact] == [(D(2023, 1, 2), 3.5, 2, 5)]
    reasons = {r["row_no"]: r["reject_reason"] for r in classify_overtime(rows, staff).collect()}
    assert reasons == {2: None, 3: None, 4: "hours_out_of_range", 5: "unknown_employee", 6: "missing_value"}


def test_lift_is_null_without_baseline(spark):
    days = [D(2023, 1, d) for d in range(1, 4)]
    grid = spark.createDataFrame([(1, d, 2) for d in days], "product_id bigint, sale_date date, units bigint")
    promos = spark.createDataFrame([(9, "P", 1, "ad", D(2023, 1, 1), D(2023, 1, 4), Decimal("0"))],
                                   "promotion_id bigint, promotion_code string, product_id bigint, promotion_type string, "
                                   "start_date date, end_date date, discount_rate decimal(4,2)")
    row = sales.promotion_lift(grid, promotion_days(promos)).first()
    assert row["base_days"] == 0 and row["baseline_per_day"] is None and row["lift"] is None


def test_clipped_comparison_rates(spark):
    # The observed range starts ten days before the change: 20 units then, 270 in the 90 days from it.
    versions = spark.createDataFrame(
        [(1, 1, D(2022, 1, 1), D(2023, 1, 11), "A", "n", 10_000_000_000),
         (1, 2, D(2023, 1, 11), None, "B", "n", 10_000_000_001)],
        "product_id bigint, version_no int, valid_from date, valid_to date, brand string, product_name string, "
        "product_version_key bigint")
    lines = [(t, 1, 2, 0) for t in range(10)] + [(100 + t, 1, 3, 0) for t in range(90)]
    s = sales_rows(spark, lines)
    dates = [D(2023, 1, 1) + dt.timedelta(days=i) for i in range(10)] + \
            [D(2023, 1, 11) + dt.timedelta(days=i) for i in range(90)]
    mapping = spark.createDataFrame([(t, d) for t, d in zip([*range(10), *range(100, 190)], dates)],
                                    "transaction_id bigint, day date")
    s = s.join(mapping, "transaction_id").drop("sale_date").withColumnRenamed("day", "sale_date")
    row = sales.rebrand_effect(s, versions, 90).first()
    assert (row["days_before"], row["units_before"], row["units_per_day_before"]) == (10, 20, 2.0)
    assert (row["days_after"], row["units_after"], row["units_per_day_after"]) == (90, 270, 3.0)
    assert (row["old_brand"], row["new_brand"]) == ("A", "B")

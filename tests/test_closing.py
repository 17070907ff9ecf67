"""Closed months stay as they were written; margins use up the oldest deliveries first."""

import datetime as dt
from decimal import Decimal

from tillhouse.plans.closing import ClosedBooks, close_months
from tillhouse.plans.margins import fifo_margin

SCANS = ("transaction_id bigint, line_no int, store_id bigint, scan_ts timestamp, exported_at timestamp, quantity int, "
         "gross_amount decimal(18,2), discount_rate decimal(4,2)")


def line(number, sold, exported, quantity=1):
    """A made-up scan line of store 1 at 10.00 a unit."""
    return (number, 1, 1, dt.datetime.fromisoformat(sold), dt.datetime.fromisoformat(exported), quantity, Decimal(10 * quantity), Decimal("0.10"))


def test_late_lines_leave_closed_months_alone(spark, tmp_path):
    books = ClosedBooks(spark, str(tmp_path / "books"))

    def close(lines):
        rows = close_months(books, spark.createDataFrame(lines, SCANS)).collect()
        return {(r.booked_month.month, r.sale_month.month): (r.lines, r.units, r.net_sales) for r in rows}

    assert close([]) == {}
    early = [line(1, "2024-01-31 23:00", "2024-02-03 23:59"), line(2, "2024-01-31 09:00", "2024-02-01 00:00", 2)]
    assert close(early) == {(1, 1): (2, 3, Decimal("27.00"))}
    assert books.closed_through() == dt.date(2023, 12, 1)
    late = [*early, early[0], line(3, "2024-01-30 09:00", "2024-02-04 00:00"), line(4, "2024-02-02 09:00", "2024-02-04 10:00", -1)]
    want = {(1, 1): (2, 3, Decimal("27.00")), (2, 1): (1, 1, Decimal("9.00")), (2, 2): (1, -1, Decimal("-9.00"))}
    assert close(late) == want
    assert books.closed_through() == dt.date(2024, 1, 1)
    written = sorted((tmp_path / "books").rglob("*.parquet"))
    assert close(late) == want
    much_later = [*late, line(5, "2024-01-29 09:00", "2024-05-20 10:00")]
    assert close(much_later) == want | {(5, 1): (1, 1, Decimal("9.00"))}
    assert set(written) <= set((tmp_path / "books").rglob("*.parquet"))


def test_margin_takes_oldest_deliveries_first(spark):
    day = dt.date.fromisoformat
    bought = spark.createDataFrame(
        [(1, 7, day("2024-01-05"), 2, 1, "delivered", 3, Decimal("10.00")), (1, 7, day("2024-01-02"), 9, 1, "delivered", 2, Decimal("1.01")),
         (1, 7, day("2024-01-01"), 1, 1, "delivered", None, Decimal("5.00")), (1, 7, None, 3, 1, "open", 50, Decimal("5.00"))],
        "store_id bigint, product_id bigint, delivery_date date, order_id bigint, line_no int, delivery_status string, quantity int, cost_amount decimal(18,2)")
    sold = spark.createDataFrame(
        [(1, 7, day("2024-01-01"), 1, Decimal("4.00")), (1, 7, day("2024-02-01"), 2, Decimal("8.00")), (1, 7, day("2024-03-01"), -1, Decimal("-4.00")),
         (1, 7, day("2024-04-01"), 9, Decimal("36.00")), (1, 8, day("2024-04-01"), 1, Decimal("4.00")), (1, -1, day("2024-04-01"), 1, Decimal("4.00"))],
        "store_id bigint, product_id bigint, sale_date date, quantity int, net_amount decimal(18,2)")
    got = {(r.product_id, r.month.month): (r.costed_units, r.cost, r.margin) for r in fifo_margin(sold, bought).collect()}
    assert got == {(7, 1): (1, Decimal("0.51"), Decimal("3.49")), (7, 2): (2, Decimal("3.83"), Decimal("4.17")),
                   (7, 3): (-1, Decimal("-3.33"), Decimal("-0.67")), (7, 4): (3, Decimal("10.00"), None), (8, 4): (0, Decimal("0.00"), None)}

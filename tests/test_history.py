"""Versioned dimensions: change detection, boundaries and batch folding."""

import datetime as dt


from tillhouse.operators.joins import join_as_of
from tillhouse.plans import dims
from tillhouse.plans.incremental import HistoryStore, product_kind
from tillhouse.sources.tables import SCHEMAS

D = dt.date


def changes(spark, rows):
    """Product change rows (product_id, change_seq, day, brand, name); other columns fixed."""
    full = [(p, s, d, "000000000042", n, b, 1, "Dairy", None) for p, s, d, b, n in rows]
    return spark.createDataFrame(full, SCHEMAS["product_changes"])


def versions(spark, rows):
    return sorted(dims.product_history(changes(spark, rows), with_unknown=False)
                  .select("version_no", "valid_from", "valid_to", "is_current", "brand").collect())


def test_no_op_rows_add_no_version_and_reversion_adds_one(spark):
    rows = [(1, 1, D(2023, 1, 1), "A", "n"), (1, 2, D(2023, 2, 1), "A", "n"),
            (1, 3, D(2023, 3, 1), "B", "n"), (1, 4, D(2023, 4, 1), "A", "n")]
    got = versions(spark, rows)
    assert [r["brand"] for r in got] == ["A", "B", "A"]
    assert [r["valid_from"] for r in got] == [D(2023, 1, 1), D(2023, 3, 1), D(2023, 4, 1)]
    assert [r["valid_to"] for r in got] == [D(2023, 3, 1), D(2023, 4, 1), None]
    assert [r["is_current"] for r in got] == [False, False, True]


def test_null_is_a_value_of_its_own(spark):
    rows = [(1, 1, D(2023, 1, 1), None, "n"), (1, 2, D(2023, 2, 1), None, "n"),
            (1, 3, D(2023, 3, 1), "A", "n"), (1, 4, D(2023, 4, 1), None, "n")]
    assert [r["brand"] for r in versions(spark, rows)] == [None, "A", None]


def test_last_row_of_a_day_counts(spark):
    rows = [(1, 1, D(2023, 1, 1), "A", "n"), (1, 3, D(2023, 1, 5), "A", "n"), (1, 2, D(2023, 1, 5), "B", "n")]
    got = versions(spark, rows)
    assert len(got) == 1 and got[0]["brand"] == "A"


def test_untracked_attributes_take_latest_values(spark):
    df = spark.createDataFrame(
        [(1, 1, D(2023, 1, 1), "1", "n", "A", 1, "Dairy", None),
         (1, 2, D(2023, 6, 1), "2", "n", "B", 2, "Bakery", None)], SCHEMAS["product_changes"])
    got = dims.product_history(df, with_unknown=False).select("barcode", "department_name").distinct().collect()
    assert [tuple(r) for r in got] == [("2", "Bakery")]


def test_unknown_member_and_keys(spark):
    dim = dims.product_history(changes(spark, [(7, 1, D(2023, 3, 9), "A", "n")])).collect()
    keys = sorted(r["product_version_key"] for r in dim)
    assert keys == [-1, 7 * 10**8 + 20230309]
    unknown = [r for r in dim if r["product_id"] == -1][0]
    assert unknown["version_no"] == 0 and unknown["is_current"] and unknown["product_name"] == "Unknown"


def test_sale_on_change_day_takes_new_version_and_early_sale_has_none(spark):
    hist = dims.product_history(changes(spark, [(1, 1, D(2023, 1, 1), "A", "n"), (1, 2, D(2023, 5, 1), "B", "n")]),
                                with_unknown=False)
    facts = spark.createDataFrame([(1, D(2023, 5, 1)), (1, D(2023, 4, 30)), (1, D(2022, 12, 31))],
                                  "product_id bigint, sale_date date")
    got = {r["sale_date"]: r["brand"] for r in
           join_as_of(facts, hist, "product_id", "product_id", "sale_date", ["brand"]).collect()}
    assert got == {D(2023, 5, 1): "B", D(2023, 4, 30): "A", D(2022, 12, 31): None}


def test_back_dated_batch_equals_full_rebuild_and_is_idempotent(spark, tmp_path):
    rows = [(1, 1, D(2023, 1, 1), "A", "n"), (1, 2, D(2023, 6, 1), "B", "n"), (2, 1, D(2023, 1, 1), "X", "m")]
    late = [(1, 3, D(2023, 3, 1), "B", "n"), (1, 4, D(2023, 6, 1), "A", "n")]
    store = HistoryStore(spark, str(tmp_path / "dim"), product_kind())
    store.initialize(changes(spark, rows))
    untouched = sorted(tuple(r) for r in store.dimension().filter("product_id = 2").collect())
    for _ in range(2):
        store.apply(changes(spark, late))
        want = dims.product_history(changes(spark, rows + late))
        got = store.dimension()
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    assert sorted(tuple(r) for r in store.dimension().filter("product_id = 2").collect()) == untouched

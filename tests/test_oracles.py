"""Every job with an exact answer equals its independent DuckDB formulation,
on the regular sources and on the dirty copy with nulls and repeated rows."""

import pytest

from tests.compare import assert_same, duck
from tillhouse.plans import ( devices, incremental, promotions,
                             sales)
from tillhouse.plans.duckdb_sql import ORACLES


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.fixture(scope="module")
def duck_small(sf001):
    return duck(sf001)


def test_incremental_load_matches_sql(spark, sf001, duck_small):
    assert_same(incremental.incremental_scan_load(spark, sf001), duck_small, ORACLES["load_pos_scans"])

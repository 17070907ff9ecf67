"""Ranks by ranges against one window over all rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillhouse.operators.ranking import with_dense_rank


@pytest.mark.parametrize("ranges", [1, 4, 50])
def test_dense_rank_equals_one_window(spark, ranges):
    rng = random.Random(ranges)
    values = [rng.choice([None, 0.0, -1.5, 7.25, rng.random(), float(rng.randrange(20))]) for _ in range(500)]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "id int, lead double")
    want = rows.withColumn("rank", F.dense_rank().over(Window.orderBy(F.asc_nulls_last("lead"))))
    assert sorted(map(tuple, with_dense_rank(rows, "lead", "rank", ranges).collect())) == sorted(map(tuple, want.collect()))


def test_tables_without_values(spark):
    empty = spark.createDataFrame([], "id int, lead double")
    assert with_dense_rank(empty, "lead", "rank").collect() == []
    assert [r["rank"] for r in with_dense_rank(spark.createDataFrame([(1, None), (2, None)], "id int, lead double"), "lead", "rank").collect()] == [1, 1]

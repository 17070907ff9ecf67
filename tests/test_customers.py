"""Customer segments: measures against SQL, and how well the groups hold together."""

import math
import statistics
from collections import defaultdict

import pytest

from tests.compare import duck
from tillhouse.plans import customers


def spread(points):
    centre = [statistics.fmean(p[k] for p in points) for k in range(3)]
    return sum((p[k] - centre[k]) ** 2 for p in points for k in range(3))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segments(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = customers.customer_segments(spark, path).collect()
    want = duck(path).execute("""
        WITH lines AS (SELECT DISTINCT transaction_id, line_no, scan_ts, gross_amount, discount_rate FROM pos_scans),
        tx AS (SELECT transaction_id, max(CAST(scan_ts AS DATE)) AS day, sum(round(gross_amount * (1 - discount_rate), 2)) AS net FROM lines GROUP BY 1)
        SELECT customer_id, count(*), (SELECT max(CAST(scan_ts AS DATE)) FROM pos_scans) - max(day), CAST(sum(net) AS DECIMAL(28,2))
        FROM tx JOIN (SELECT DISTINCT transaction_id, customer_id FROM loyalty_swipes WHERE customer_id IS NOT NULL) USING (transaction_id)
        GROUP BY customer_id""").fetchall()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(want)
    measures = [[math.log1p(r.visits) for r in rows], [math.log1p(r.recency_days) for r in rows], [math.log1p(max(r.net_sales, 0)) for r in rows]]
    scaled = list(zip(*[[(x - statistics.fmean(m)) / (statistics.pstdev(m) or 1) for x in m] for m in measures], strict=True))
    groups, sales = defaultdict(list), defaultdict(list)
    for r, point in zip(rows, scaled, strict=True):
        groups[r.segment].append(point)
        sales[r.segment].append(float(r.net_sales))
    assert sorted(groups) == [1, 2, 3, 4, 5]
    means = [statistics.fmean(sales[k]) for k in range(1, 6)]
    assert means == sorted(means, reverse=True)
    assert sum(map(spread, groups.values())) <= spread(scaled) / 2


def test_no_customers(spark):
    empty = spark.createDataFrame([], "customer_id bigint, visits bigint, recency_days int, net_sales decimal(28,2)")
    assert customers.segments(empty).collect() == []

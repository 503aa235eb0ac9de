"""Exact medians per group against the same medians worked out in plain Python."""

import random
from decimal import Decimal
from statistics import median

from fleetpay.plans.medians import medians


def test_medians_of_groups_with_ties_nulls_and_far_values(spark):
    rng = random.Random(3)
    groups = {
        "one": [Decimal("7.25")], "two": [Decimal("-150.00"), Decimal("99999.99")], "ties": [Decimal("5.00")] * 6 + [Decimal("900.00")] * 5,
        "halves": [Decimal("99.99")] * 3 + [Decimal("100.00")] * 3, "many": [Decimal(rng.randrange(-50_000, 500_000)) / 100 for _ in range(1001)],
    }
    rows = [(k, v) for k, vs in groups.items() for v in [*vs, None]] + [("empty", None)]
    df = spark.createDataFrame(rows, "name string, rev decimal(18,2)")
    got = {r["name"]: r["median"] for r in medians(df, "rev", "name").collect()}
    assert got == {k: (float(sorted(v)[(len(v) - 1) // 2]) + float(sorted(v)[len(v) // 2])) / 2 for k, v in groups.items()}
    everything = [v for vs in groups.values() for v in vs]
    assert medians(df, "rev").first()["median"] == float(median(everything))
    assert medians(df.limit(0), "rev", "name").count() == 0

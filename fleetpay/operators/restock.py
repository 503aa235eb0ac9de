"""Forecast of next week's sales of each product at each terminal.

A forecast weighs a pair's recent weeks against its longer past.  How much each
counts is learned from all pairs together: the weights are those that would have
forecast the last known week best.  They start from the plain mean of eight weeks,
so that little data changes little.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror

# Numbers of weeks before the forecast one whose mean weekly sales are weighed.
SPANS = (2, 8, 26)
PLAIN = np.array([0.0, 1.0, 0.0])
WEEK = 7 * 86_400_000_000
# Weight of the plain mean, in pairs that sell one piece a week.
TRUST = 20.0


def weekly_sales(m: Mirror) -> DataFrame:
    """Per terminal and product: sales in each of the last two weeks, and the mean
    weekly sales of the ``SPANS`` before next week (``next``), the last week
    (``last``) and the one before (``earlier``).  Weeks end with the latest sale."""
    b = B.inner_base(m, card=None).filter(C.ok() & F.col("ts").isNotNull() & ~F.col("is_test") & C.filled("product_id"))
    b = b.select("sn", "product_id", C.ntz_micros("ts").alias("at"))
    latest = b.select(F.max("at")).scalar()
    week = F.floor((latest - F.col("at")) / WEEK)
    within = lambda first, n: C.count_when((F.col("week") >= first) & (F.col("week") < first + n))
    means = [F.array(*[within(first, n) / n for n in SPANS]).alias(name) for first, name in ((0, "next"), (1, "last"), (2, "earlier"))]
    return b.withColumn("week", week).groupBy("sn", "product_id").agg(
        within(0, 1).alias("sold"), within(1, 1).alias("sold_before"), *means)


def _weights(pairs: DataFrame, means: str, sold: str) -> np.ndarray:
    """Least-squares weights of ``means`` for ``sold`` over all pairs."""
    x = [F.col(means)[k] for k in range(len(SPANS))]
    sums = pairs.agg(*[F.sum(a * b) for a in x for b in (*x, F.col(sold))]).first()
    table = np.array([value or 0.0 for value in sums], float).reshape(len(SPANS), -1)
    return np.linalg.solve(table[:, :-1] + TRUST * np.eye(len(SPANS)), table[:, -1] + TRUST * PLAIN)


def _forecast(means: str, weights: np.ndarray) -> Column:
    return F.greatest(F.lit(0.0), sum((F.col(means)[k] * float(w) for k, w in enumerate(weights)), F.lit(0.0)))


def restock_forecast(m: Mirror) -> DataFrame:
    """Every pair of terminal and product ever sold, with the sales of the last
    week, their plain forecast ``mean8``, the learned forecast made for that week
    without knowing any of its sales (``backtest``), and the one for next week."""
    pairs = m.pin(weekly_sales(m), "weekly-sales")
    return pairs.select(
        "sn", "product_id", "sold", F.col("last")[SPANS.index(8)].alias("mean8"),
        _forecast("last", _weights(pairs, "earlier", "sold_before")).alias("backtest"),
        _forecast("next", _weights(pairs, "last", "sold")).alias("next_week"))

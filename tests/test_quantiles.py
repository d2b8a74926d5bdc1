"""The distributed exact median equals a sort-based one, also with much-repeated values."""

import numpy as np
import pytest

from martcraft.operators.quantiles import exact_median, exact_order_statistics


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 4001])
def test_exact_median_matches_numpy(spark, n):
    rng = np.random.default_rng(n)
    values = rng.normal(10, 5, n).round(3).tolist()
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    assert exact_median(df, "x") == pytest.approx(float(np.median(values)))


def test_ranks_among_repeated_values(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 50, 3000), np.full(2000, 25)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(4)
    ordered = np.sort(values)
    ranks = [0, 1, 2499, 2500, 4999]
    got = exact_order_statistics(df, "x", ranks)
    assert got == [ordered[k] for k in ranks]


def test_no_values_gives_none(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_median(df, "x") is None


def test_median_between_two_equally_frequent_values(spark):
    df = spark.range(2000).selectExpr("cast(id % 2 as double) as x")
    assert exact_median(df, "x") == 0.5

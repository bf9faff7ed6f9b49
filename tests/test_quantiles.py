import numpy as np
import pytest

from leadflow.functions.quantiles import linear_quantiles, medians
from leadflow.operators.ordering import with_positions
from pyspark.sql import functions as F


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy_through_narrowing(spark, seed):
    rng = np.random.default_rng(seed)
    n = 20_000
    values = np.round(rng.lognormal(10, 1, n), 2)
    values[rng.integers(0, n, 2_000)] = 1234.5  # a heavy repeated value
    ints = rng.integers(0, 90, n).astype(float)
    rows = [(float(a), float(b) if i % 17 else None) for i, (a, b) in enumerate(zip(values, ints))]
    df = spark.createDataFrame(rows, "x double, y double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = linear_quantiles(df, ["x", "y"], probs)
    ys = np.array([r[1] for r in rows if r[1] is not None])
    for p in probs:
        assert got["x"][p] == pytest.approx(np.percentile(values, p * 100), rel=1e-12)
        assert got["y"][p] == pytest.approx(np.percentile(ys, p * 100), rel=1e-12)


def test_median_between_two_values_that_fill_the_column(spark):
    df = spark.range(400_000).select(F.when(F.col("id") % 2 == 0, 30.0).otherwise(40.0).alias("age"))
    assert medians(df, ["age"])["age"] == 35.0


def test_median_small_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (4.0,), (None,), (2.0,), (10.0,)], "x double")
    assert medians(df, ["x"])["x"] == 3.0
    empty = spark.createDataFrame([(None,)], "x double")
    assert medians(empty, ["x"])["x"] is None


def test_positions_match_a_sort(spark):
    rng = np.random.default_rng(7)
    rows = [(int(a), int(b), f"id{i:05d}") for i, (a, b) in enumerate(zip(rng.integers(0, 5, 3000), rng.integers(0, 50, 3000)))]
    df = spark.createDataFrame(rows, "a int, b int, k string").repartition(7)
    got = with_positions(df, [F.col("a").desc(), F.col("b").asc(), F.col("k").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, len(rows) + 1))
    assert [(r["a"], r["b"], r["k"]) for r in by_pos] == expected

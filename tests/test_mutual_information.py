"""Nearest-neighbour mutual information against brute force and against known values; rows are made up."""

import math
import pathlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from latetrack.operators.ordering import nearest_distance
from latetrack.operators.preparation import mutual_information

SCHEMA = "order_id string, Delayed_time bigint, a double, b double, c double"


def digamma(n):
    return -0.5772156649015329 + sum(1 / k for k in range(1, n))


def by_hand(x, y, k=3):
    """The estimator point by point; labels that occur once are left out."""
    use = [i for i in range(len(x)) if (y == y[i]).sum() > 1]
    x, y = x[use], y[use]
    total = digamma(len(x))
    for i in range(len(x)):
        own = np.sort(np.abs(x[(y == y[i]) & (np.arange(len(x)) != i)] - x[i]))
        size = min(k, len(own))
        inside = max(1, int((np.abs(x - x[i]) < own[size - 1]).sum()))
        total += (digamma(size) - digamma(len(own) + 1) - digamma(inside)) / len(x)
    return max(total, 0.0)


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_nearest_distance_across_block_edges(spark, block):
    rng = random.Random(3)
    rows = [(f"o{i:03d}", rng.choice("ab") if i else "c", rng.randrange(200) / 4) for i in range(90)]
    out = nearest_distance(spark.createDataFrame(rows, "id string, g string, v double"), ["g"], "v", "id", 3, "d", block_rows=block)
    got = {r["id"]: r["d"] for r in out.collect()}
    for i, g, v in rows:
        others = sorted(abs(w - v) for j, h, w in rows if h == g and j != i)
        assert got[i] == (others[min(3, len(others)) - 1] if others else None)


def test_estimates_match_brute_force(spark):
    rng = np.random.default_rng(8)
    y = np.append(rng.integers(-3, 4, 150), [12, 9, 9])  # one label alone, one with two rows
    # Multiples of 1/1024, so that distances are exact.
    x = np.round(np.stack([y + rng.normal(size=153), rng.normal(size=153), rng.integers(0, 2, 153)]) * 1024) / 1024
    rows = [(f"o{i}", int(y[i]), *map(float, x[:, i])) for i in range(153)]
    found = {r["feature"]: r["mutual_information"] for r in mutual_information(spark.createDataFrame(rows, SCHEMA), ["a", "b", "c"], noise=0.0).collect()}
    for f, v in zip("abc", x, strict=True):
        assert found[f] == pytest.approx(by_hand(v, y), abs=1e-8)


@pytest.mark.parametrize("rows_per_range", [20, 100])
def test_estimates_match_brute_force_across_ranges(spark, rows_per_range):
    rng = np.random.default_rng(10)
    y = np.append(rng.integers(0, 4, 300), [7, 8, 8, 9, 9, 9, 9])
    x = np.round(np.stack([y + rng.normal(size=307), rng.exponential(size=307), rng.integers(0, 3, 307)]) * 1024) / 1024
    df = spark.createDataFrame([(f"o{i}", int(y[i]), *map(float, x[:, i])) for i in range(307)], SCHEMA)
    found = {r["feature"]: r["mutual_information"] for r in mutual_information(df, ["a", "b", "c"], noise=0.0, range_rows=rows_per_range).collect()}
    for f, v in zip("abc", x, strict=True):
        assert found[f] == pytest.approx(by_hand(v, y), abs=1e-8)


def test_values_are_written_once_for_all_steps(spark):
    rng = random.Random(11)
    rows = [(f"order-{i:027d}", rng.randrange(16), rng.random(), rng.random(), rng.random()) for i in range(100_000)]
    df = spark.createDataFrame(rows, SCHEMA).checkpoint()
    root = pathlib.Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    before = size()
    mutual_information(df, ["a", "b", "c"]).collect()
    assert size() - before < 16 * 300_000  # bytes per value; a value itself takes eight


def test_estimates_are_close_to_known_values(spark):
    rng = np.random.default_rng(9)
    y = rng.integers(0, 4, 4000)
    rows = [(f"o{i}", int(v), float(v) + float(e), float(n), float(v // 2)) for i, (v, e, n) in enumerate(zip(y, rng.random(4000), rng.normal(size=4000), strict=True))]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("c", F.when(F.col("c") > 0, F.col("c")))  # NULL stands for 0
    found = {r["feature"]: r["mutual_information"] for r in mutual_information(df, ["a", "b", "c"]).collect()}
    assert found["a"] == pytest.approx(math.log(4), abs=0.05)
    assert found["b"] < 0.05 and found["c"] == pytest.approx(math.log(2), abs=0.05)

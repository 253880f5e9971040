"""Quantiles, histograms and row numbering against brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.operators.ranking import (
    approx_quantiles,
    equal_width_histogram,
    exact_quantiles,
    reliable_checkpoint,
    with_row_index,
)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    a = np.round(rng.gamma(2.0, 150.0, 5000), 1)
    b = rng.integers(0, 20, 3000).astype(float)  # many ties
    rows = [(float(x), None) for x in a] + [(None, float(y)) for y in b]
    df = spark.createDataFrame(rows, "a double, b double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 0.999, 1.0]
    got = {r.measure: r for r in exact_quantiles(df.withColumn("c", F.lit(None).cast("double")),
                                                 ["a", "b", "c"], probs).collect()}
    for name, arr in (("a", a), ("b", b)):
        assert got[name].n == len(arr)
        for i, p in enumerate(probs):
            assert got[name][f"q{i}"] == pytest.approx(float(np.quantile(arr, p)), rel=1e-12, abs=1e-9)
    assert got["c"].n == 0 and got["c"].q0 is None


def test_approx_quantiles_rank_within_bound(spark):
    a = np.arange(10000, dtype=float)
    df = spark.createDataFrame([(float(x),) for x in a], "a double")
    r = approx_quantiles(df, ["a"], [0.5, 0.999]).first()
    assert abs(r.q0 - 4999.5) <= 10000 * 0.001 + 1
    assert abs(r.q1 - 9989.0) <= 10000 * 0.001 + 1


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    h = equal_width_histogram(df, "v", 5).orderBy("bin").collect()
    assert [r.rides for r in h] == [1, 0, 1, 0, 1]
    assert h[0].lower == 0.0 and h[-1].upper == pytest.approx(10.0)
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h2 = equal_width_histogram(const, "v", 4).orderBy("bin").collect()
    assert h2[0].lower == 2.5 and sum(r.rides for r in h2) == 2
    empty = spark.createDataFrame([(None,)], "v double")
    assert equal_width_histogram(empty, "v", 4).count() == 0


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 2500).select((F.col("id") * 7 % 2500).alias("k")).repartition(9)
    out = with_row_index(df, "pos", ["k"]).collect()
    assert sorted(r.pos for r in out) == list(range(1, 2501))
    assert all(r.pos == r.k + 1 for r in out)
    unordered = with_row_index(df, "sk").select("sk").collect()
    assert sorted(r.sk for r in unordered) == list(range(1, 2501))


def test_stored_rows_are_read_back_without_another_job(spark):
    spark.sparkContext.setJobGroup("stored-rows", "one write")
    try:
        stored = reliable_checkpoint(spark.range(10).selectExpr("id", "CAST(NULL AS STRING) AS name"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("stored-rows")) == 1
    assert stored.dtypes == [("id", "bigint"), ("name", "string")] and stored.count() == 10

"""Key lookups: broadcast when small, hot-key split when large, NULL-safe keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake import queries as Q
from ridelake.operators import dimensions, lookups
from ridelake.operators.ranking import reliable_checkpoint
from ridelake.plans import gold


def _data(spark):
    # A probe where key 'hot' holds most rows, plus NULL and unmatched keys (made up).
    probe = spark.createDataFrame(
        [("hot", None)] * 50 + [("a", "x"), ("b", None), (None, "y"), ("zz", "q")],
        "k string, k2 string",
    )
    dim = spark.createDataFrame(
        [("hot", None, 1), ("a", "x", 2), ("b", None, 3), (None, "y", 4)], "k string, k2 string, sk long"
    )
    return probe, dim


def _expected(probe):
    # NULL-safe match on both columns: ('hot', NULL) -> 1, ('a','x') -> 2, ('b', NULL) -> 3, (NULL,'y') -> 4.
    return [1] * 50 + [2, 3, 4, None]


def test_lookup_paths_agree(spark, monkeypatch):
    probe, dim = _data(spark)
    want = _expected(probe)
    small = lookups.lookup_key(probe, dim, ["k", "k2"], "sk", dim_rows=4, null_safe=True)
    assert sorted([r.sk for r in small.collect()], key=lambda v: (v is None, v)) == want
    monkeypatch.setattr(lookups, "BROADCAST_BYTE_LIMIT", 0)
    hot = lookups.hot_keys(probe, ["k", "k2"], share=0.1)
    assert [tuple(r) for r in hot.collect()] == [("hot", None)]
    for share in (0.001, 0.1, 1.0):  # every key hot, one, none
        monkeypatch.setattr(lookups, "HOT_KEY_SHARE", share)
        spread = lookups.lookup_key(probe, dim, ["k", "k2"], "sk", dim_rows=4, null_safe=True)
        plan = spread._jdf.queryExecution().optimizedPlan().toString()
        assert "_bucket" in plan and "Union" not in plan
        assert sorted([r.sk for r in spread.collect()], key=lambda v: (v is None, v)) == want
        plain = lookups.lookup_key(probe, dim, ["k"], "sk", dim_rows=4)
        assert sorted([r.sk for r in plain.collect()], key=lambda v: (v is None, v)) == [1] * 50 + [2, 3, None, None]


def test_facts_read_silver_once(spark, data_root, monkeypatch):
    built = Q.layers(spark, str(data_root / "odd"))
    dims = {name: df for name, df in built.star.tables().items() if name != "fact_rides"}
    expected = sorted(map(str, gold.build_fact(built.silver, dims).drop("loaded_at", "booking_sk").collect()))
    monkeypatch.setattr(lookups, "BROADCAST_BYTE_LIMIT", 0)
    fact = gold.build_fact(built.silver, dims)
    scans = [r for r in fact._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in r and "booking_value" in r]
    assert len(scans) == 1
    assert sorted(map(str, fact.drop("loaded_at", "booking_sk").collect())) == expected


def test_facts_find_large_dimensions_without_a_join(spark, data_root, monkeypatch):
    built = Q.layers(spark, str(data_root / "odd"))
    dims = {name: df for name, df in built.star.tables().items() if name != "fact_rides"}
    monkeypatch.setattr(lookups, "BROADCAST_BYTE_LIMIT", 0)
    plan = gold.build_fact(built.silver, dims)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_values_that_would_share_a_key_are_told_apart(spark, monkeypatch):
    # Made-up attributes; NULL stands in different places, and three keys must do for five values.
    values = [("a", None), (None, "a"), ("b", "c"), (None, None), ("d", None)]
    rows = spark.createDataFrame(values, "k string, k2 string")
    assert rows.select(lookups.derived_key(["k", "k2"])).distinct().count() == 5
    few = lambda on: F.pmod(F.xxhash64(*on), F.lit(3)) + 1
    monkeypatch.setattr(lookups, "derived_key", few)
    monkeypatch.setattr(dimensions, "derived_key", few)
    monkeypatch.setattr(lookups, "BROADCAST_BYTE_LIMIT", 0)
    dim = dimensions.store_with_derived_keys(rows, ["k", "k2"], "sk", reliable_checkpoint)
    keys = {(r.k, r.k2): r.sk for r in dim.collect()}
    assert len(keys) == len(set(keys.values())) == 5
    found = lookups.lookup_key(rows, dim, ["k", "k2"], "sk", dim_rows=5, null_safe=True, complete=True)
    assert {(r.k, r.k2): r.sk for r in found.collect()} == keys


def test_plain_keys_do_not_match_null(spark):
    probe, dim = _data(spark)
    out = lookups.lookup_key(probe.select("k"), dim.select("k", "sk"), ["k"], "sk", dim_rows=4)
    assert out.filter(F.col("k").isNull() & F.col("sk").isNotNull()).count() == 0


def test_star_join_split_matches_plain_join(spark, monkeypatch):
    # Made-up facts where ride key 1 holds most rows.
    fact = spark.createDataFrame([(i, 1 if i % 10 else (i % 7) + 2) for i in range(500)], "booking_sk long, ride_sk long")
    dim = spark.createDataFrame([(k, f"type{k}") for k in range(1, 8)], "ride_sk long, vehicle_type string")
    plain = fact.join(dim, "ride_sk").select("booking_sk", "vehicle_type")
    monkeypatch.setattr(lookups, "BROADCAST_BYTE_LIMIT", 0)
    split = lookups.star_join(fact, dim, "ride_sk").select("booking_sk", "vehicle_type")
    assert "_bucket" in split._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(split.collect()) == sorted(plain.collect())

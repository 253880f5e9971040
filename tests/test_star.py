"""Star schema invariants and constraint checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake import queries as Q
from ridelake.operators.quality import ConstraintViolation, check_constraints, key_violations, orphan_violations
from ridelake.plans import gold


@pytest.fixture(scope="module")
def built(spark, data_root):
    return Q.layers(spark, str(data_root / "odd"))


def test_fact_has_one_row_per_silver_row(built):
    assert built.star.fact_rides.count() == built.silver.count()
    assert built.star.fact_rides.select("booking_id").distinct().count() == built.silver.count()


def test_star_joins_back_to_silver(built):
    back = gold.star_roundtrip(built.star)
    s = built.silver.select(
        "booking_id", "customer_id", "pickup_location", "drop_location", "vehicle_type", "booking_status",
        "payment_method",
        F.when(F.col("date").isNotNull() & F.col("time").isNotNull(),
               F.date_format("date", "yyyyMMdd").cast("long") * 10000
               + F.substring("time", 1, 2).cast("long") * 100 + F.substring("time", 4, 2).cast("long")).alias("minute_key"),
    )
    assert back.exceptAll(s).count() == 0 and s.exceptAll(back).count() == 0


def test_no_constraint_violations(built):
    report = {r.rule: r.violations for r in check_constraints(built.silver, built.star).collect()}
    assert len(report) == 11 and all(v == 0 for v in report.values())


def test_surrogate_keys_unique(built):
    for name, sk in (("dim_datetime", "datetime_sk"), ("dim_customer", "customer_sk"),
                     ("dim_location", "location_sk"), ("dim_ride", "ride_sk"), ("fact_rides", "booking_sk")):
        df = getattr(built.star, name)
        assert df.select(sk).distinct().count() == df.count()
        assert df.filter(F.col(sk).isNull()).count() == 0


def test_violation_counts(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "b")], "sk long, k string")
    assert key_violations(dim, "k").first().violations == 3
    fact = spark.createDataFrame([(1,), (9,), (None,)], "fk long")
    assert orphan_violations(fact, "fk", dim, "sk").first().violations == 1


def test_loader_refuses_duplicate_keys(spark, tmp_path):
    from ridelake.plans.nightly import load_silver_table
    from ridelake.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    from ridelake.schemas import SILVER_SCHEMA

    # Made-up booking IDs; every other silver column is NULL.
    def rows(*ids):
        blank = [None] * (len(SILVER_SCHEMA.fields) - 1)
        return spark.createDataFrame([(i, *blank) for i in ids], SILVER_SCHEMA)

    first = load_silver_table(rows("B1", "B2"), wh)
    assert first.count() == 2
    assert load_silver_table(rows("B1", "B2"), wh).count() == 2  # replaced, not appended
    dup = rows("B1", "B1")
    with pytest.raises(ConstraintViolation):
        load_silver_table(dup, wh)
    assert wh.read("silver").count() == 2  # the earlier table stays


def test_star_without_broadcast_matches(spark, data_root, built, monkeypatch, tmp_path):
    """The shuffle path with hot-key splitting (used for large dimensions) gives the same star."""
    from ridelake.operators import lookups

    monkeypatch.setattr(lookups, "BROADCAST_BYTE_LIMIT", 0)
    monkeypatch.setattr(lookups, "HOT_KEY_SHARE", 0.01)
    star = gold.build_star(built.silver)
    a = gold.star_roundtrip(star)
    b = gold.star_roundtrip(built.star)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

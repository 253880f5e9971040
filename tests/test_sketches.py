"""Quantiles from merged sketches have nearly the right rank."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake import queries as Q
from ridelake.operators.cleaning import completed
from ridelake.operators.profiling import BOX_MEASURES
from ridelake.plans.silver import raw_view
from ridelake.plans.sketches import add_sketches, sketched_quantiles
from ridelake.sources.warehouse import Warehouse

SHARES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99, "p999": 0.999}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ranks_are_close_after_many_batches(spark, data_root, tmp_path, folder):
    view = raw_view(Q.bookings(spark, str(data_root / folder))).cache()
    wh = Warehouse(spark, str(tmp_path / "lake"))
    for i in [0, 1, 2, 1]:  # the second batch arrives twice
        add_sketches(view.where(F.pmod("line_no", F.lit(3)) == i), wh, f"batch {i}")
    add_sketches(view.limit(0), wh, "empty")
    found = {r.measure: r for r in sketched_quantiles(wh).collect()}
    values = view.where(completed() & F.col("line_no").isNotNull()).select(*BOX_MEASURES).toPandas()
    for measure, r in found.items():
        known = values[measure].dropna().astype(float)
        assert (r.n, r.min, r.max) == (len(known), known.min(), known.max())
        for name, share in SHARES.items():
            below, upto = (known < r[name]).mean(), (known <= r[name]).mean()
            assert below - 0.002 <= share <= upto + 0.002, (measure, name)
    assert len(found) == len(BOX_MEASURES)

"""Property tests: exact quantiles and first-line deduplication against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelake.operators.cleaning import dedup_keep_first
from ridelake.operators.ranking import exact_quantiles

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=0, max_size=60),
    parts=st.integers(1, 6),
)
def test_exact_quantiles_property(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values] or [(None,)], "v double").repartition(parts)
    probs = [0.0, 0.25, 0.5, 0.999, 1.0]
    row = exact_quantiles(df, ["v"], probs).first()
    present = np.array([v for v in values if v is not None])
    assert row.n == len(present)
    for i, p in enumerate(probs):
        got = row[f"q{i}"]
        if len(present) == 0:
            assert got is None
        else:
            assert got == pytest.approx(float(np.quantile(present, p)), abs=1e-9)


line = st.tuples(
    st.sampled_from(["A", "B", "C", None]),          # booking key (NULL kept as its own key)
    st.integers(0, 3),                                 # delivery day
    st.sampled_from(["f1", "f2"]),                     # file
    st.integers(1, 4),                                 # line number
    st.sampled_from(["Completed", "Cancelled by Driver"]),
)


@SETTINGS
@given(lines=st.lists(line, min_size=1, max_size=30), parts=st.integers(1, 5))
def test_dedup_property(spark, lines, parts):
    # Copies share (file, line number) and so carry the same content.
    content = {}
    rows = []
    for key, day, f, n, status in lines:
        key, day, status = content.setdefault((f, n), (key, day, status))
        rows.append((key, day, f, n, status))
    df = spark.createDataFrame(rows, "k string, received_at int, source_file string, line_no int, s string")
    got = {r.k: (r.received_at, r.source_file, r.line_no, r.s)
           for r in dedup_keep_first(df.repartition(parts), ["k"], ("received_at", "source_file", "line_no")).collect()}
    want = {}
    for key, day, f, n, status in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        want.setdefault(key, (day, f, n, status))
    assert got == want

"""Sketch-based queries: every answer's rank lies within 0.001 * n of the exact rank."""

from __future__ import annotations

import math

import duckdb
import pytest

from ridelake import queries as Q
from ridelake.plans import reference_sql


def _completed_values(data_dir: str, measure: str) -> list[float]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ride_bookings AS SELECT * FROM '{data_dir}/ride_bookings.parquet'")
    sql = f"WITH raw_lines AS ({(reference_sql.SQL_DIR / 'raw_lines.sql').read_text()}) " \
          f"SELECT {measure} FROM raw_lines WHERE booking_status = 'Completed' AND {measure} IS NOT NULL ORDER BY 1"
    return [r[0] for r in con.execute(sql).fetchall()]


def _rank_ok(values: list[float], answer: float, q: float) -> bool:
    n = len(values)
    target = q * (n - 1)
    lo = next(i for i, v in enumerate(values) if v >= answer)
    hi = max(i for i, v in enumerate(values) if v <= answer)
    return answer in values and (lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_numeric_summary_approx(spark, data_root, folder):
    d = str(data_root / folder)
    exact = {r.measure: r for r in Q.numeric_summary(spark, d).collect()}
    for r in Q.numeric_summary_approx(spark, d).collect():
        e = exact[r.measure]
        assert r.n == e.n and r.min == e.min and r.max == e.max
        assert math.isclose(r.mean, e.mean, rel_tol=1e-9) and math.isclose(r.stddev, e.stddev, rel_tol=1e-9)
        values = _completed_values(d, r.measure)
        for q, ans in ((0.5, r.median), (0.99, r.p99), (0.999, r.p999)):
            assert _rank_ok(values, ans, q), (r.measure, q, ans)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trim_upper_quantile_approx(spark, data_root, folder):
    d = str(data_root / folder)
    r = Q.trim_upper_quantile_approx(spark, d).first()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ride_bookings AS SELECT * FROM '{d}/ride_bookings.parquet'")
    parsed = (reference_sql.SQL_DIR / "deduplicated_lines.sql").read_text()
    vals = [x[0] for x in con.execute(
        f"SELECT booking_value FROM ({parsed}) WHERE booking_status = 'Completed' AND booking_value IS NOT NULL ORDER BY 1"
    ).fetchall()]
    total = con.execute(f"SELECT count(*) FROM ({parsed})").fetchone()[0]
    assert r.n == len(vals)
    assert _rank_ok(vals, r.threshold, 0.999)
    assert r.removed == sum(v > r.threshold for v in vals)
    assert r.kept == total - r.removed

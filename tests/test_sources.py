"""Reading delivered CSV files and the small shares operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake.operators.cleaning import normalize_missing, strip_id_quotes
from ridelake.operators.shares import attach_scalar, ratio_to_max, share_of_total
from ridelake.sources.bookings import read_raw_csv


def test_read_raw_csv_tokens_and_quotes(spark, tmp_path):
    # A made-up delivered file: doubled quotes inside a quoted ID, tokens for missing values.
    text = (
        "Date,Time,Booking ID,Booking Status,Customer ID\n"
        '2024-01-01,07:05:09,"""B1""",Completed,null\n'
        "2024-01-02,08:00:00,B2,NA,C2\n"
        "2024-01-03,09:00:00,,Completed,C3\n"
    )
    path = tmp_path / "rides_2024-01-01.csv"
    path.write_text(text)
    df = read_raw_csv(spark, str(path))
    assert {"booking_id", "booking_status", "source_file", "line_no", "received_at"} <= set(df.columns)
    rows = strip_id_quotes(normalize_missing(df)).orderBy("line_no").collect()
    assert [r.booking_id for r in rows] == ["B1", "B2", "nan"]
    assert [r.customer_id for r in rows] == ["nan", "C2", "C3"]
    assert rows[1].booking_status is None
    assert rows[0].line_no < rows[1].line_no < rows[2].line_no


def test_shares(spark):
    g = spark.createDataFrame([("a", 2), ("b", 6), ("c", 0)], "k string, n long")
    out = {r.k: r for r in ratio_to_max(share_of_total(g, "n"), "n", integer=True).collect()}
    assert out["a"].n_pct == 25.0 and out["b"].n_pct == 75.0
    assert out["b"].n_ratio == 1.0 and out["a"].n_ratio == 0.0
    zero = spark.createDataFrame([("a", 0)], "k string, n long")
    assert share_of_total(zero, "n").first().n_pct is None
    one = g.agg(F.sum("n").alias("total"))
    assert {r.total for r in attach_scalar(g, one).collect()} == {8}

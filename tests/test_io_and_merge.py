"""CSV export round trip, fallback reading, type-1 upserts and append-only inserts."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.errors import AnalysisException
from ridelake.schemas import SILVER_SCHEMA
from ridelake.sources import csv_export
from ridelake.sources.csv_export import read_silver_csv, read_silver_with_fallback, write_silver_csv


def _silver_rows(spark):
    # Made-up texts with commas, quotes, line breaks, empty strings and NULLs.
    base = ["B1", dt.date(2024, 1, 1), "07:05:09", "Completed ", "C1", " Auto", 'Gate "North", Road', "X" * 250,
            6.7964272649676865, None, "line one\nline two", "", None, decimal.Decimal("549.25"), 0.1, 4.5, 1e-7, "UPI"]
    other = ["B2", None, None, "Cancelled by Driver", "C2", "Bike", "A", "B", None, None, "Reason Unknown",
             "Reason Unknown", "Reason Unknown", None, None, None, None, None]
    return spark.createDataFrame([tuple(base), tuple(other)], SILVER_SCHEMA)


def test_csv_round_trip(spark, tmp_path):
    rows = _silver_rows(spark)
    path = str(tmp_path / "export")
    write_silver_csv(rows, path)
    write_silver_csv(rows, path)  # overwrites, no duplicates
    back = read_silver_csv(spark, path)
    assert back.schema == SILVER_SCHEMA
    assert sorted(back.collect()) == sorted(rows.collect())


def test_csv_export_bounds_its_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_export, "ROWS_PER_FILE", 10)
    rows = _silver_rows(spark).limit(1).crossJoin(spark.range(25)).drop("id").coalesce(1)
    write_silver_csv(rows, str(tmp_path / "export"))
    assert len(list((tmp_path / "export").glob("part-*.csv"))) == 3
    assert read_silver_csv(spark, str(tmp_path / "export")).count() == 25


def test_fallback_only_for_missing_table(spark, tmp_path):
    rows = _silver_rows(spark)
    write_silver_csv(rows, str(tmp_path / "export"))
    got = read_silver_with_fallback(spark, str(tmp_path / "no_table"), str(tmp_path / "export"))
    assert got.count() == 2
    rows.write.parquet(str(tmp_path / "table"))
    assert read_silver_with_fallback(spark, str(tmp_path / "table"), str(tmp_path / "nowhere")).count() == 2
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception) as err:
        read_silver_with_fallback(spark, str(tmp_path / "broken"), str(tmp_path / "nowhere")).collect()
    assert not isinstance(err.value, AnalysisException) or "nowhere" not in str(err.value)


def test_register_and_read_tables(spark, data_root):
    from ridelake import queries as Q
    from ridelake.sources.warehouse import read_table, register_tables

    built = Q.layers(spark, str(data_root / "sf0.001"))
    names = register_tables(built.warehouse, "ridelake_test")
    assert set(names) >= {"silver", "fact_rides", "dim_ride"}
    n = spark.sql("SELECT count(*) AS n FROM ridelake_test.fact_rides WHERE is_complete = 'Yes'").first().n
    assert n == built.star.fact_rides.filter("is_complete = 'Yes'").count()
    assert read_table(spark, "ridelake_test.dim_location", ["location_name"]).columns == ["location_name"]
    assert read_table(spark, built.warehouse.path("silver")).count() == built.silver.count()


def test_warehouse_exists_without_success_marker(spark, tmp_path):
    from ridelake.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert not wh.exists("t")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(wh.path("t"))
    assert wh.exists("t")
    wh.create_if_absent("t", spark.range(1).schema)
    assert wh.read("t").count() == 3  # an existing table is never recreated


def test_empty_table_folder_does_not_hide_behind_an_old_export(spark, tmp_path):
    (tmp_path / "silver").mkdir()
    with pytest.raises(AnalysisException):
        read_silver_with_fallback(spark, str(tmp_path / "silver"), str(tmp_path / "export"))


def test_a_new_session_does_not_reuse_an_old_build(spark, data_root, monkeypatch):
    from ridelake import queries as Q

    folder = str(data_root / "sf0.001")
    first = Q.layers(spark, folder).warehouse.root
    assert Q.layers(spark, folder).warehouse.root == first
    monkeypatch.setattr(Q, "_BUILT", {})
    assert Q.layers(spark, folder).warehouse.root != first


def test_reports_of_silver_build_no_star(spark, data_root, monkeypatch):
    from ridelake import queries as Q

    monkeypatch.setattr(Q, "_BUILT", {})
    folder = str(data_root / "sf0.001")
    keys = Q.assign_surrogate_keys(spark, folder)
    (root,) = Q._BUILT.values()
    assert not Q.Warehouse(spark, root).exists("fact_rides")
    built = Q.layers(spark, folder)
    assert built.warehouse.root == root
    assert built.star.dim_customer.count() == keys.count() and built.star.fact_rides.count() == built.silver.count()

"""Runnable reports: each function takes a session and a data folder.

The data folder holds the delivered tables as Parquet: ``ride_bookings``
(booking lines), ``place_updates`` and ``booking_dictionary``.  The first
function that needs the silver table or the star builds it once per input
(raw -> silver -> star, written under the session's checkpoint folder) and
later functions read those tables, as a nightly build and its reports would.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import cleaning as C
from ridelake.operators import dimensions, quality, topk
from ridelake.operators import profiling as P
from ridelake.operators.ranking import reliable_checkpoint
from ridelake.plans import gold, nightly, operations, reports, ride_totals, silver, sketches, summary_reports
from ridelake.plans import validation as V
from ridelake.schemas import (
    DIM_CUSTOMER_SCHEMA,
    DIM_LOCATION_SCHEMA,
    GOLD_TABLES,
    SILVER_SCHEMA,
)
from ridelake.settings import work_dir
from ridelake.sources.bookings import read_bookings, read_raw_csv
from ridelake.sources.csv_export import read_silver_csv
from ridelake.sources.csv_export import read_silver_with_fallback as _read_with_fallback
from ridelake.sources.files import locate
from ridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Path of an input table inside the data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered booking lines."""
    return read_bookings(spark, table_path(data_dir, "ride_bookings"))


def place_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and zone updates per place."""
    return spark.read.parquet(table_path(data_dir, "place_updates"))


def booking_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data dictionary of a cleaned booking."""
    return spark.read.parquet(table_path(data_dir, "booking_dictionary"))


@dataclass
class Layers:
    """Stored silver table and star built from one input."""

    warehouse: Warehouse
    silver: DataFrame
    star: gold.Star


_BUILT: dict[tuple, str] = {}


def _input_signature(spark: SparkSession, path: str) -> str:
    """Fingerprint of the stored input files (names, sizes, modification times)."""
    fs, p = locate(spark, path)
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()


def clean_into(raw: DataFrame, wh: Warehouse) -> DataFrame:
    """raw -> silver table with its audit, validated before it is written."""
    build = silver.build_silver(raw)
    return nightly.load_silver_table(
        build.silver, wh, audit=lambda rows: silver.cleaning_audit(raw, replace(build, silver=rows))
    )


def build_layers(spark: SparkSession, raw: DataFrame, wh: Warehouse) -> Layers:
    """raw -> silver table with its audit -> star tables, each validated before it is written."""
    stored = clean_into(raw, wh)
    star = gold.silver_to_gold(stored, wh)
    return Layers(warehouse=wh, silver=stored, star=star)


def _complete(wh: Warehouse, names: Iterable[str]) -> bool:
    return all(wh.exists(n) for n in names)


def build_key(spark: SparkSession, data_dir: str) -> tuple:
    """What identifies a build that reports of one session may share."""
    src = table_path(data_dir, "ride_bookings")
    return spark.sparkContext.applicationId, src, _input_signature(spark, src)


def _cleaned(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse with the silver table for ``data_dir``, cleaned once per session.

    Reports of one session share the build; a new session always cleans and
    builds again, since equal file sizes and times do not prove equal content.
    """
    key = build_key(spark, data_dir)
    if key in _BUILT:
        wh = Warehouse(spark, _BUILT[key])
        if _complete(wh, (nightly.SILVER_TABLE, nightly.SILVER_AUDIT)):
            return wh
    wh = Warehouse(spark, work_dir(spark, "build"))
    clean_into(bookings(spark, data_dir), wh)
    _BUILT[key] = wh.root
    log.info("built silver for %s under %s", data_dir, wh.root)
    return wh


def layers(spark: SparkSession, data_dir: str) -> Layers:
    """The silver table and star for ``data_dir``; the star is built when a report first reads it."""
    wh = _cleaned(spark, data_dir)
    rows = wh.read(nightly.SILVER_TABLE, SILVER_SCHEMA)
    # A build that failed leaves empty tables.
    built = _complete(wh, GOLD_TABLES) and not wh.read("fact_rides").isEmpty()
    star = gold.Star.from_warehouse(wh) if built else gold.silver_to_gold(rows, wh)
    return Layers(warehouse=wh, silver=rows, star=star)


def _star(spark: SparkSession, data_dir: str) -> gold.Star:
    return layers(spark, data_dir).star


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).read(nightly.SILVER_TABLE, SILVER_SCHEMA)


# ---- cleaning and star --------------------------------------------------------------


def raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the booking lines into a new silver table and its CSV export; returns the table.

    One row per booking, deduplicated, trimmed and imputed.
    """
    wh = Warehouse(spark, work_dir(spark, "silver"))
    stored = nightly.load_silver_table(silver.raw_to_silver(bookings(spark, data_dir)), wh)
    nightly.export_silver_csv(stored, wh)
    return stored


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load a new star from silver; returns the fact with its natural keys."""
    wh = Warehouse(spark, work_dir(spark, "gold"))
    return gold.fact_with_natural_keys(gold.silver_to_gold(_silver(spark, data_dir), wh))


# ---- business reports ---------------------------------------------------------------


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One KPI row: rides, completion, and revenue, distance and rating of completed rides."""
    return reports.executive_kpis(_star(spark, data_dir))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rides per calendar month: volume, revenue, distance and rating."""
    return reports.monthly_performance(_star(spark, data_dir))


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rides per hour of day with the day period."""
    return reports.hourly_revenue(_star(spark, data_dir))


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rides per ISO weekday."""
    return reports.weekday_performance(_star(spark, data_dir))


def top_routes_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 directed routes with the highest flagged revenue."""
    return reports.top_routes_by_revenue(_star(spark, data_dir))


def cancellation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-completed rides by status and reasons with wait times and estimated loss."""
    return reports.cancellation_impact(_star(spark, data_dir))


def vehicle_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle type: volume, completion, flagged revenue and distance, rating."""
    return reports.vehicle_performance(_star(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rides and revenue per payment method with shares."""
    return reports.payment_mix(_star(spark, data_dir))


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rated rides per driver-rating band."""
    return reports.rating_bands(_star(spark, data_dir))


def opportunity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by day-period grid with the integer-volume opportunity score."""
    return reports.opportunity_matrix(_star(spark, data_dir))


def opportunity_matrix_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by day-period grid with the fractional-volume opportunity score."""
    return reports.opportunity_matrix(_star(spark, data_dir), fractional_volume=True)


def top_routes_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 directed routes with the highest flagged revenue, unrounded."""
    return reports.top_routes_unrounded(_star(spark, data_dir))


def cancellation_rate_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup place: bookings, cancellations and no-driver bookings with shares."""
    return reports.cancellation_rate_by_pickup(_star(spark, data_dir))


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: customers with a flagged ride and how many ride again next month."""
    return reports.customer_repeat_rate(_star(spark, data_dir))


def demand_by_route_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rides and revenue per directed route and hour of day."""
    return reports.demand_by_route_hour(_star(spark, data_dir))


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: offers, acceptance, rides, cancellations, revenue and rating."""
    return operations.driver_scorecard(_silver(spark, data_dir), spark.read.parquet(table_path(data_dir, "driver_offers")))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose repeated lines disagree on status or fare."""
    return operations.duplicate_conflicts(bookings(spark, data_dir))


def pickup_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """December's expected bookings per pickup place and hour, learned from the months before."""
    year = 2024
    return operations.pickup_demand_forecast(
        silver.deduplicated_lines(bookings(spark, data_dir)), date(year, 1, 1), date(year, 12, 1), date(year, 12, 31)
    )


# ---- silver views ---------------------------------------------------------------------


def cancelled_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bookings whose status contains 'Cancel'."""
    return C.filter_by_status(_silver(spark, data_dir), "cancelled").select(
        "booking_id", "booking_status", "reason_for_cancelling_by_customer", "driver_cancellation_reason"
    )


def premium_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed silver rides with a fare above 1,400."""
    return C.premium_rides(_silver(spark, data_dir)).select("booking_id", "booking_value", "ride_distance", "vehicle_type")


def sort_chronologically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bookings with their chronological position."""
    return topk.sort_chronologically(_silver(spark, data_dir))


def strict_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact flags by exact status."""
    return C.add_status_flags(_silver(spark, data_dir), strict=True).select(
        "booking_id", "is_complete", "is_cancelled", "is_incomplete"
    )


def trim_upper_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare tail trimming with a sketch quantile: n, threshold, removed and kept rows.

    The threshold is stored before rows are counted against it, since a sketch may
    answer differently when it is computed again.
    """
    dedup = reliable_checkpoint(
        silver.deduplicated_lines(bookings(spark, data_dir)).select("booking_status", "booking_value")
    )
    t = reliable_checkpoint(C.upper_quantile_threshold(dedup, "booking_value", 0.999, exact=False))
    above = F.coalesce(C.completed() & (F.col("booking_value") > t.select("threshold").scalar()), F.lit(False))
    counts = dedup.agg(F.struct(F.count_if(above).alias("removed"), F.count_if(~above).alias("kept"))).scalar()
    return t.select("n", F.col("threshold").cast("double"), counts.getField("removed").alias("removed"), counts.getField("kept").alias("kept"))


def trim_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated bookings kept by the 1.5 IQR rule on four measures."""
    columns = ["booking_id", "avg_vtat", "avg_ctat", "booking_value", "ride_distance"]
    dedup = silver.deduplicated_lines(bookings(spark, data_dir)).select(*columns, "booking_status")
    return C.trim_iqr(reliable_checkpoint(dedup)).select(*columns)


# ---- raw profiles ---------------------------------------------------------------------


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.raw_view(bookings(spark, data_dir))


def add_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day and weekday name of every raw line."""
    v = C.add_time_features(_view(spark, data_dir))
    return v.select("source_file", F.col("line_no").cast("long"), F.col("hour").cast("int"), "weekday_name")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, rows and values present."""
    return P.schema_profile(bookings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: missing values and their share."""
    return P.null_counts(bookings(spark, data_dir))


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines repeating a booking ID, as stored and with quotes removed."""
    return P.duplicate_key_count(bookings(spark, data_dir))


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines and completed lines per hour of day."""
    return P.demand_by_hour(_view(spark, data_dir))


def demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed raw lines per weekday, all seven days."""
    return P.demand_by_weekday(_view(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and shares of each raw status."""
    return P.status_distribution(_view(spark, data_dir))


def vehicle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per vehicle type."""
    return P.vehicle_distribution(_view(spark, data_dir))


def route_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes, routes seen once and the top ten routes' share."""
    return P.route_concentration(_view(spark, data_dir))


def hourly_profile_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly profile of the five busiest pickup places."""
    return P.hourly_profile_by_pickup(_view(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary of fare and vehicle wait on completed raw lines."""
    return P.numeric_summary(_view(spark, data_dir))


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of fare and vehicle wait with sketch quantiles."""
    return P.numeric_summary(_view(spark, data_dir), exact=False)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of four measures on completed raw lines."""
    return P.boxplot_stats(_view(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences and outlier counts of four measures on completed raw lines."""
    return P.iqr_outliers(_view(spark, data_dir))


def quantiles_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of four measures on completed lines, kept up to date month by month with sketches.

    Each month is read once; its sketches are merged with those of the months before.
    """
    wh, raw = _fresh_warehouse(spark, "sketches"), bookings(spark, data_dir)
    month = F.date_format("received_at", "yyyy-MM")
    names = [r.month for r in raw.select(month.alias("month")).distinct().collect()]  # one row for each month
    for name in sorted(names, key=str):
        sketches.add_sketches(silver.raw_view(raw.where(month.eqNullSafe(F.lit(name)))), wh, str(name))
    return sketches.sketched_quantiles(wh)


def extreme_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.999 quantile, values above it and maximum of fare and vehicle wait."""
    return P.extreme_tail(_view(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of completed-line fares."""
    return P.histogram(_view(spark, data_dir), "booking_value", 100)


def vtat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of completed-line vehicle wait."""
    return P.histogram(_view(spark, data_dir), "avg_vtat", 50)


def top_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup places with the most completed lines."""
    return topk.top_pickups(_view(spark, data_dir))


def top_routes_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent directed routes over all lines."""
    return topk.top_routes_by_count(_view(spark, data_dir))


def top_rides_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten completed lines with the highest fare."""
    return topk.top_rides_by_value(_view(spark, data_dir))


def top_rides_by_vtat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten completed lines with the longest vehicle wait."""
    return topk.top_rides_by_vtat(_view(spark, data_dir))


def peak_hour_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest hour of each of the five busiest pickup places."""
    return topk.peak_hour_by_pickup(_view(spark, data_dir))


def busiest_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday with the most lines."""
    return topk.busiest_weekday(_view(spark, data_dir))


# ---- reconciliation and quality ------------------------------------------------------------


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the cleaning removed and where it cut the fare tail."""
    return silver.cleaning_audit(bookings(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and silver counts side by side with differences."""
    return V.reconcile_layers(_view(spark, data_dir), _silver(spark, data_dir))


def silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the silver layer."""
    return V.silver_summary(_view(spark, data_dir), _silver(spark, data_dir))


def compare_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-fare statistics before and after cleaning."""
    return V.compare_distributions(_view(spark, data_dir), _silver(spark, data_dir))


def datetime_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range and key uniqueness of the datetime dimension."""
    return V.datetime_coverage(_star(spark, data_dir).dim_datetime)


def warehouse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve post-load metrics of the star."""
    return V.warehouse_metrics(_star(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each gold table."""
    return V.table_row_counts(_star(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending rows per key, length and foreign-key rule of silver and the star."""
    L = layers(spark, data_dir)
    return quality.check_constraints(L.silver, L.star)


def check_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver values against the data dictionary, per column and rule."""
    return quality.dictionary_violations(_silver(spark, data_dir), booking_dictionary(spark, data_dir))


# ---- dimensions -------------------------------------------------------------------------


def build_dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The datetime dimension without its surrogate key."""
    return _star(spark, data_dir).dim_datetime.drop("datetime_sk")


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension without its surrogate key."""
    return _star(spark, data_dir).dim_customer.drop("customer_sk")


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension without its surrogate key."""
    return _star(spark, data_dir).dim_location.drop("location_sk")


def build_dim_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride dimension without its surrogate key."""
    return _star(spark, data_dir).dim_ride.drop("ride_sk")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension rows with a unique long key each."""
    customers = dimensions.build_dim_customer(_silver(spark, data_dir))
    return reliable_checkpoint(dimensions.assign_surrogate_keys(customers, "customer_sk"))


def star_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural values recovered through the star's keys."""
    return gold.star_roundtrip(_star(spark, data_dir))


# ---- loads and incremental merges ---------------------------------------------------------

# Lines received before this day form the "earlier" load of the incremental jobs.
EARLIER_LOAD_BEFORE = "2024-07-01"


def _earlier_lines(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("received_at") < F.lit(EARLIER_LOAD_BEFORE).cast("timestamp_ntz"))


def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, work_dir(spark, label))


def load_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the silver table with freshly cleaned rows (twice: no copies appear)."""
    wh = _fresh_warehouse(spark, "silver-load")
    rows = silver.raw_to_silver(bookings(spark, data_dir))
    nightly.load_silver_table(rows, wh)
    return nightly.load_silver_table(wh.read(nightly.SILVER_TABLE), wh)


def load_delivery(paths: list[str], wh: Warehouse) -> DataFrame:
    """Clean the CSV delivery at the first of ``paths`` that exists into the silver table of ``wh``."""
    return nightly.load_silver_table(silver.raw_to_silver(read_raw_csv(wh.spark, paths)), wh)


def export_silver_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver as a CSV export and read it back with silver types."""
    wh = _fresh_warehouse(spark, "silver-export")
    path = nightly.export_silver_csv(_silver(spark, data_dir), wh)
    return read_silver_csv(spark, path)


def read_silver_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from its table, or from the CSV export when no table was written.

    This run writes only the export, so the read takes the fallback path.
    """
    wh = _fresh_warehouse(spark, "silver-fallback")
    path = nightly.export_silver_csv(_silver(spark, data_dir), wh)
    return _read_with_fallback(spark, wh.path(nightly.SILVER_TABLE), path)


def refresh_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star from the earlier lines, fully refresh it from all lines, count rows."""
    wh = _fresh_warehouse(spark, "gold-refresh")
    raw = bookings(spark, data_dir)
    build_layers(spark, _earlier_lines(raw), wh)
    build_layers(spark, raw, wh)
    return V.table_row_counts(gold.Star.from_warehouse(wh))


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lines into a star made from the earlier ones; each fact as its keys tell it.

    ``batch`` says whether a fact was stored before ('existing') or came with the
    second load ('new').
    """
    wh = _fresh_warehouse(spark, "star-extension")
    last_key = gold.last_booking_key(build_layers(spark, _earlier_lines(bookings(spark, data_dir)), wh).star)
    star = gold.extend_star(_silver(spark, data_dir), wh)
    batch = F.when(F.col("booking_sk") <= F.lit(last_key), F.lit("existing")).otherwise(F.lit("new"))
    return gold.natural_values(star).select(
        "booking_id", batch.alias("batch"), "minute_key", "customer_id", "first_ride_date", "pickup_location",
        "drop_location", "vehicle_type", "booking_status", "payment_method", "amount",
    )


def insert_new_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which bookings a star made from the earlier lines held, and which the full load appended."""
    return incremental_star_load(spark, data_dir).select("booking_id", "batch")


def monthly_performance_from_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance after a second load, added up from totals that each load of facts left.

    Only the facts of the new load are read for it.
    """
    wh = _fresh_warehouse(spark, "ride-totals")
    build_layers(spark, _earlier_lines(bookings(spark, data_dir)), wh)
    ride_totals.update_totals(wh)
    gold.extend_star(_silver(spark, data_dir), wh)
    return reports.monthly_performance(ride_totals.update_totals(wh))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly run from raw lines to the executive KPI row of the new star."""
    wh = _fresh_warehouse(spark, "nightly")
    return nightly.nightly_refresh(spark, bookings(spark, data_dir), wh).kpis


# ---- combined reports -------------------------------------------------------------------


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw profile and top list stacked as (section, item, metric, value)."""
    return summary_reports.raw_profile_report(bookings(spark, data_dir))


def silver_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer reconciliation, cleaning audit, fare shift and constraints stacked as rows."""
    L = layers(spark, data_dir)
    return summary_reports.silver_validation_report(
        bookings(spark, data_dir), L.silver, L.star, L.warehouse.read(nightly.SILVER_AUDIT)
    )

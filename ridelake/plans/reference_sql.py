"""Independent DuckDB statements of what several jobs and reports return.

The ``sql/`` folder beside this module holds one statement per result.  The
silver rows are stated once (``silver_rows.sql``) from the raw table
``ride_bookings``; report statements read a relation named ``silver`` (or
``raw_lines`` for the uncleaned lines, ``silver_earlier`` for silver of the
lines received before the incremental cut-off day), which :func:`statement`
supplies as common table expressions.  They are used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

SILVER_BASED = (
    "executive_kpis", "monthly_performance", "hourly_revenue", "weekday_performance",
    "top_routes_by_revenue", "top_routes_unrounded", "cancellation_impact", "vehicle_performance",
    "payment_mix", "rating_bands", "opportunity_matrix", "opportunity_matrix_fractional",
    "build_dim_customer", "build_dim_location", "build_dim_datetime", "build_dim_ride", "cancelled_rides",
    "premium_rides", "cancellation_rate_by_pickup", "customer_repeat_rate", "demand_by_route_hour",
    "datetime_coverage",
    "strict_status_flags", "sort_chronologically", "star_roundtrip", "silver_to_gold", "table_row_counts",
    "warehouse_metrics", "trim_iqr", "cleaning_audit", "check_data_dictionary", "check_constraints",
    "driver_scorecard", "region_flows",
)
RAW_BASED = (
    "status_distribution", "vehicle_distribution", "demand_by_hour", "demand_by_weekday", "top_pickups",
    "top_routes_by_count", "busiest_weekday", "numeric_summary", "extreme_tail", "iqr_outliers",
    "route_concentration", "add_time_features", "duplicate_key_count", "hourly_profile_by_pickup",
    "peak_hour_by_pickup", "top_rides_by_value", "top_rides_by_vtat", "boxplot_stats", "value_histogram",
    "vtat_histogram",
)
BOTH = ("silver_summary", "reconcile_layers", "compare_distributions")
TABLE_BASED = ("schema_profile", "null_counts")
# Results that equal another statement's rows (loads that must not change rows).
SAME_AS = {
    "load_silver_table": "raw_to_silver",
    "export_silver_csv": "raw_to_silver",
    "read_silver_with_fallback": "raw_to_silver",
    "end_to_end_refresh": "executive_kpis",
    "refresh_gold_tables": "table_row_counts",
}
# Incremental loads compare silver of the lines received before this day with all lines.
EARLIER_BEFORE = "2024-07-01"
INCREMENTAL = ("upsert_customers", "insert_new_bookings", "upsert_locations")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _silver_ctes() -> str:
    return f"parsed AS ({_text('deduplicated_lines')}), silver AS ({_text('silver_rows')})"


def statement(name: str) -> str:
    """A complete DuckDB statement over the raw ``ride_bookings`` table."""
    if name == "raw_to_silver":
        return f"WITH {_silver_ctes()} SELECT * FROM silver"
    if name in SILVER_BASED:
        return f"WITH {_silver_ctes()} SELECT * FROM ({_text(name)})"
    if name in RAW_BASED:
        return f"WITH raw_lines AS ({_text('raw_lines')}) SELECT * FROM ({_text(name)})"
    if name in BOTH:
        return f"WITH {_silver_ctes()}, raw_lines AS ({_text('raw_lines')}) SELECT * FROM ({_text(name)})"
    if name in TABLE_BASED:
        return _text(name)
    if name in SAME_AS:
        return statement(SAME_AS[name])
    if name in INCREMENTAL:
        earlier = (
            f"WITH ride_bookings AS (SELECT * FROM main.ride_bookings "
            f"WHERE received_at < TIMESTAMP '{EARLIER_BEFORE} 00:00:00'), {_silver_ctes()} SELECT * FROM silver"
        )
        return f"WITH {_silver_ctes()}, silver_earlier AS ({earlier}) SELECT * FROM ({_text(name)})"
    raise KeyError(name)


def statements() -> dict[str, str]:
    """Every available statement by result name."""
    names = ("raw_to_silver", *SILVER_BASED, *RAW_BASED, *BOTH, *TABLE_BASED, *SAME_AS, *INCREMENTAL)
    return {n: statement(n) for n in names}

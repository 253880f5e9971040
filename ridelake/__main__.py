"""Command line: run one report against a data folder.

    python -m ridelake REPORT DATA_DIR [--out PATH] [--master local[8]]

Prints the result, or writes it as Parquet to ``--out``.  ``python -m
ridelake --list`` names every report.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ridelake import queries
from ridelake.settings import RECOMMENDED_CONF


def report_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and params == ["spark", "data_dir"]:
            if name not in {"bookings", "place_updates", "booking_dictionary", "layers"}:
                out.append(name)
    return sorted(out)


def main() -> None:
    ap = argparse.ArgumentParser(prog="ridelake")
    ap.add_argument("report", nargs="?")
    ap.add_argument("data_dir", nargs="?")
    ap.add_argument("--out")
    ap.add_argument("--master")
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args()
    if args.list or not args.report:
        print("\n".join(report_names()))
        return
    builder = SparkSession.builder.appName(f"ridelake-{args.report}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    df = getattr(queries, args.report)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()

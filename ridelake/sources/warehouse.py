"""Parquet tables of the silver layer and the star schema, replaced all at once.

A warehouse is a folder on any Hadoop-compatible file system.  Every load writes
its rows once, into folders of its own, and is checked there.  Publishing it adds
one small catalogue file that names the current folders of every table, so
readers see the tables before the load or after it, never a mixture, and a load
that fails changes nothing.  Folders of earlier loads stay on disk; readers that
started before a switch can finish.
"""

from __future__ import annotations

import json
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridelake.sources.files import locate, read_text, write_new_text

log = logging.getLogger(__name__)


class Load:
    """Tables written beside the current ones until :meth:`publish` switches to them."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.id = uuid.uuid4().hex
        self.version, self.folders = wh.catalogue()
        self.written = 0

    def _write(self, name: str, df: DataFrame, schema, partition_by) -> str:
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self.written += 1  # a load may write a table more than once
        folder = f"{self.wh.root}/tables/{name}/load={self.id}-{self.written}"
        writer.parquet(folder)
        return folder

    def replace(self, name: str, df: DataFrame, schema: T.StructType | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's new content (columns in ``schema`` order) and read it back."""
        self.folders[name] = [self._write(name, df, schema, partition_by)]
        return self.read(name, schema if schema is not None or partition_by else df.schema)

    def append(self, name: str, df: DataFrame, schema: T.StructType | None = None,
               partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as further rows of the table; stored rows are not touched."""
        self.folders[name] = [*self.folders.get(name, self.wh.folders(name)), self._write(name, df, schema, partition_by)]
        return self.read(name, schema)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table as it will be once this load is published."""
        return self.wh.read_folders(name, self.folders[name], schema)

    def publish(self) -> None:
        """Make every table of this load current in one step.

        Raises :class:`FileExistsError` when another load was published since
        this one began.
        """
        write_new_text(self.wh.spark, self.wh.catalogue_path(self.version + 1), json.dumps(self.folders))
        log.info("published load %s of %s", self.id, self.wh.root)


class Warehouse:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def catalogue_path(self, version: int) -> str:
        return f"{self.root}/catalogue/{version:010d}.json"

    def catalogue(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the latest published load and the folders of each table."""
        fs, folder = locate(self.spark, f"{self.root}/catalogue")
        if not fs.exists(folder):
            return 0, {}
        names = [st.getPath().getName() for st in fs.listStatus(folder)]
        latest = max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)
        return latest, json.loads(read_text(self.spark, self.catalogue_path(latest))) if latest else {}

    def begin(self) -> Load:
        """Start a load whose tables become current together."""
        return Load(self)

    def folders(self, name: str) -> list[str]:
        """The folders that hold the table's rows; none when it was never written.

        A plain folder named like the table, as other jobs may leave it, counts as
        the table until a load replaces it.
        """
        stored = self.catalogue()[1].get(name)
        if stored:
            return stored
        plain = f"{self.root}/{name}"
        fs, folder = locate(self.spark, plain)
        found = fs.exists(folder) and any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(folder))
        return [plain] if found else []

    def path(self, name: str) -> str:
        """Folder of a table's first rows, or where a plain folder of that name would lie."""
        return next(iter(self.folders(name)), f"{self.root}/{name}")

    def exists(self, name: str) -> bool:
        """True when the table has been written."""
        return bool(self.folders(name))

    def create_if_absent(self, name: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
        """Create an empty table with ``schema`` unless it already exists."""
        if not self.exists(name):
            self.overwrite(name, self.spark.createDataFrame([], schema), schema, partition_by)

    def read_folders(self, name: str, folders: list[str], schema: T.StructType | None = None) -> DataFrame:
        """The rows of the given folders of a table."""
        base = f"{self.root}/tables/{name}"
        loads = [f for f in folders if f.startswith(base)]
        parts = [self.spark.read.parquet(f) for f in folders if f not in loads]
        if loads:
            # A given schema lets tables without any row, and so without files, be read too.
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            parts.append(reader.option("basePath", base).parquet(*loads).drop("load"))
        df = reduce(DataFrame.unionByName, parts)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows; with ``schema``, columns in its order and types."""
        folders = self.folders(name)
        if not folders:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return self.read_folders(name, folders, schema)

    def overwrite(self, name: str, df: DataFrame, schema: T.StructType | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
        """Replace one table's rows with ``df`` and read it back."""
        load = self.begin()
        stored = load.replace(name, df, schema, partition_by)
        load.publish()
        return stored


# One-line descriptions stored as table comments when the tables are registered.
TABLE_COMMENTS = {
    "silver": "Cleaned bookings: one row per booking",
    "dim_datetime": "One row per booked minute with calendar attributes",
    "dim_customer": "One row per customer with the first booking date",
    "dim_location": "Every pickup or drop place, with region and zone",
    "dim_ride": "Distinct combinations of vehicle, status, payment, reasons and wait times",
    "fact_rides": "One row per booking with keys, measures and status flags",
}


def read_table(spark: SparkSession, source: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table by name, or a Parquet table by path; optionally only ``columns``."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    return df.select(*columns) if columns else df


def register_tables(wh: Warehouse, database: str, names: list[str] | None = None) -> list[str]:
    """Register the warehouse's current tables in the session catalog under ``database``.

    Creates the database if absent and a view over each table's folders, with a
    comment, so the star can be queried with ``spark.sql``.  Register again
    after a load to move the views to it.  Returns the registered names.
    """
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{wh.root}/_catalog/{database}.db'")
    stored = {name: wh.folders(name) for name in names or list(TABLE_COMMENTS)}
    out = [name for name, folders in stored.items() if folders]
    for name in out:
        columns = ", ".join(f"`{c}`" for c in wh.read(name).columns)
        rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{folder}`" for folder in stored[name])
        comment = TABLE_COMMENTS.get(name, "").replace("'", "")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` COMMENT '{comment}' AS {rows}")
    return out

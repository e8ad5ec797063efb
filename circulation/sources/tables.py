"""Scans of the circulation tables.

Every table is read with its declared `StructType`, never inferred, so a
file with an unexpected type fails loudly instead of silently changing a
column. Parquet column pruning and filter pushdown apply as usual because
the scan is a plain `spark.read.parquet`.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from circulation.runtime import stored
from circulation.schema import SPECS, spec


def table_path(root: str, table: str) -> str:
    """Location of a table under a dataset root: `<root>/<table>.parquet`."""
    return os.path.join(root, f"{table}.parquet")


def scan_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table with exactly its declared columns, order and types."""
    s = spec(table)
    df = spark.read.schema(s.struct).parquet(table_path(root, table))
    return df.select(*s.names)


def stream_table(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    The stream watches the dataset folder and picks up the table's file(s),
    including files added later, so a table written as new files becomes a
    sequence of micro-batches.
    """
    s = spec(table)
    reader = spark.readStream.schema(s.struct)
    path = table_path(root, table)
    found = stored(spark, path)
    if found is not None and found.isFile():
        # A table stored as a single file: watch its folder for that name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        src = os.path.dirname(path) or "."
    else:
        src = path
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(src).select(*s.names)


class Db(Mapping):
    """The database as a mapping of table name to DataFrame.

    Tables are scanned lazily on first access and cached in the mapping
    (as plans, not data). A mutation builds a new `Db` with `replace`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None or name not in SPECS:
                raise KeyError(name)
            self._tables[name] = scan_table(self.spark, self.root, name)
        return self._tables[name]

    def __iter__(self):
        names = set(self._tables)
        if self.root is not None:
            names |= set(SPECS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **tables: DataFrame) -> "Db":
        new = Db(self.spark, self.root, self._tables)
        new._tables.update(tables)
        return new


def load_db(spark: SparkSession, root: str, tables: Iterable[str] | None = None) -> Db:
    """A `Db` over the Parquet tables under `root`."""
    db = Db(spark, root)
    for t in tables or ():
        db[t]
    return db

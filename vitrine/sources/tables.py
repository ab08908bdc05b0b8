"""Readers of the stored tables (one Parquet dataset per table under a base folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = (
    "seller_accounts",
    "competitor_profiles",
    "order_history",
    "listing_snapshots",
    "landed_pages",
    "search_responses",
    "ranking_replies",
    "upload_lines",
    "ingest_ledger",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).order_history`` reads that table on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "base_dir"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]


def file_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None):
    """A Parquet file-stream reader over ``source`` and the folder it lists.

    A folder is streamed file by file as files arrive. A single stored file is streamed from its
    folder with a name filter, since the file source lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not os.path.isdir(source) and source.endswith(".parquet") and "://" not in source:
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader, source

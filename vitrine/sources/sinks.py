"""Table sinks: slice replacement, appends, create-if-absent and the landed-batch writer.

Daily tables are Parquet datasets partitioned by their day column (``correspondent_date``,
``landing_day``, ...). A *slice* is a day plus further key columns, usually the seller: a load
replaces whole slices. Only the day is a folder; the seller stays a column inside the day's files,
sorted, so a year of thousands of sellers is hundreds of folders rather than millions of small
files, and row-group statistics still prune a seller's rows.

Replacing slices of a day rewrites that day's folder: the rows of the day's other slices are kept,
the replaced slices' rows are swapped in, the merged day is first written to a scratch folder (a
job cannot overwrite the files it reads) and then moved into place with Spark's dynamic partition
overwrite, which rewrites only the day folders present in the frame. A slice that was loaded but
yielded no rows must still be cleared, so every loaded slice also gets one marker row
(``_slice_marker`` true, other columns null); ``read_slices`` hides the markers. Every touched day
is rewritten by one job, with no per-slice loop on the driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import many_tasks, scratch_path

MARKER = "_slice_marker"


def with_slice_markers(rows: DataFrame, slices: DataFrame, slice_cols: list[str]) -> DataFrame:
    """``rows`` plus one marker row per slice of ``slices`` (so empty slices are replaced too)."""
    data = rows.withColumn(MARKER, F.lit(False))
    markers = slices.select(*slice_cols).distinct()
    for name, type_ in rows.dtypes:
        if name not in slice_cols:
            markers = markers.withColumn(name, F.lit(None).cast(type_))
    markers = markers.withColumn(MARKER, F.lit(True))
    return data.unionByName(markers.select(data.columns))


def replace_slices(rows: DataFrame, path: str, slice_cols: list[str], slices: DataFrame | None = None,
                   days: list | None = None) -> None:
    """Replace the slices of ``rows`` (and the listed, possibly empty, ``slices``) in the table at ``path``.

    The first slice column is the folder partition; any further slice columns are keys inside it.
    A caller that knows all touched days names them in ``days``: then no other day's files are read.
    """
    spark = rows.sparkSession
    day, keys = slice_cols[:1], list(slice_cols[1:])
    listed = slices if slices is not None else rows
    frame = with_slice_markers(rows, listed, slice_cols)
    if keys and table_exists(spark, path):
        touched = listed.select(*slice_cols).distinct()
        current = spark.read.schema(frame.schema).parquet(path)
        if days is None:
            current = current.join(touched.select(*day).distinct(), day, "left_semi")
        else:
            current = current.where(F.col(day[0]).isin(days))
        # Null-safe: a slice with a null key (seller unknown) is replaced like any other.
        same = [current[c].eqNullSafe(touched[c]) for c in slice_cols]
        kept = current.join(touched, same, "left_anti")
        merged = kept.unionByName(frame, allowMissingColumns=True).select(frame.columns)
        scratch = os.path.join(os.path.dirname(path.rstrip("/")), f"_rewrite-{uuid.uuid4().hex}")
        _write_days(merged, scratch, day, keys, dynamic=False)
        # The scratch files already hold whole sorted slices of one day each: move them without a shuffle.
        _write_days(spark.read.schema(frame.schema).parquet(scratch), path, day, keys, dynamic=True, shuffle=False)
        _delete(spark, scratch)
    else:
        _write_days(frame, path, day, keys, dynamic=True)


def _write_days(frame: DataFrame, path: str, day: list[str], keys: list[str], dynamic: bool,
                shuffle: bool = True) -> None:
    """Write ``frame`` partitioned by ``day``, sorted by key; large slices are dealt to several tasks."""
    if shuffle:
        frame = frame.hint("rebalance", *day, *keys)
    writer = frame.sortWithinPartitions(*day, *keys).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*day).parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this module created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """Read a slice-replaced table without its marker rows."""
    df = spark.read.parquet(path)
    if MARKER in df.columns:
        df = df.where(~F.col(MARKER)).drop(MARKER)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def create_table_if_absent(spark: SparkSession, path: str, schema: str, slice_cols: list[str]) -> None:
    """Create an empty table at ``path``, partitioned by day like ``replace_slices`` writes it, unless one exists.

    One marker row on an early day keeps the table's columns readable.
    """
    if not table_exists(spark, path):
        rows = spark.createDataFrame([], schema)
        early = spark.range(1).select(F.lit("1970-01-01").cast(rows.schema[slice_cols[0]].dataType).alias(slice_cols[0]),
                                      *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in slice_cols[1:]])
        with_slice_markers(rows, early, slice_cols).write.mode("errorifexists").partitionBy(*slice_cols[:1]).parquet(path)


def append(rows: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    writer = rows.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def staged(rows: DataFrame, name: str, spark: SparkSession | None = None) -> DataFrame:
    """``rows`` written to a new scratch table and read back, so later steps don't work them out again.

    A stream's batch is read back with the caller's own ``spark``: a stream's session plans without
    adaptive execution, so it ignores the rebalancing of days before they are written.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def overwrite(rows: DataFrame, path: str) -> None:
    """Write a whole table (for example a new ledger version) to a fresh path."""
    rows.write.mode("overwrite").parquet(path)


def write_landed_batches(batches: DataFrame, root: str) -> None:
    """Write one JSON array file per (store, dataset, day, batch) under ``store/dataset/date=day``.

    Each array is assembled by one ``collect_list`` per batch, and a batch holds at most 500
    elements, so no group grows with the data. ``maxRecordsPerFile`` 1 puts every array in a file
    of its own, and the dynamic overwrite replaces the written day folders whole, leaving other days.
    A new ``root`` has no days to leave, so its folders need not be moved in one by one.
    """
    spark = batches.sparkSession
    mode = "dynamic" if table_exists(spark, root) else "static"
    arrays = batches.groupBy("store_name", "dataset", "landing_day", "batch").agg(
        F.array_sort(F.collect_list(F.struct("position", "element"))).alias("items"))
    text = arrays.select(
        "store_name", "dataset", F.date_format("landing_day", "yyyy-MM-dd").alias("date"),
        F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["element"]), ","), F.lit("]")).alias("value"),
    )
    text = text.repartition(many_tasks(spark), "store_name", "dataset", "date")
    (text.write.mode("overwrite").option("partitionOverwriteMode", mode).option("maxRecordsPerFile", 1)
     .partitionBy("store_name", "dataset", "date").text(root))


def landed_batch_path(root: str, store: str, dataset: str, day: str) -> str:
    return os.path.join(root, f"store_name={store}", f"dataset={dataset}", f"date={day}")

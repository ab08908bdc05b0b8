"""Streams fed file by file, stopped and restarted, end equal to the batch jobs."""

import os
import tempfile
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from vitrine.plans import jobs
from vitrine.sources.tables import read_table, table_path
from vitrine.streaming.order_summary import SellerSummaryStream


def split_table(base_dir: str, name: str, parts: int, out: str, shuffle_key: str) -> list[str]:
    """Write the table as ``parts`` files in a scrambled row order, so slices span files."""
    table = pq.read_table(table_path(base_dir, name))
    order = sorted(range(table.num_rows), key=lambda i: hash((str(table[shuffle_key][i]), i)) % 9973)
    table = table.take(order)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for k in range(parts):
        path = os.path.join(out, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def staged_source(base_dir, name, parts, shuffle_key):
    root = tempfile.mkdtemp(prefix="vitrine-stream-")
    files = os.path.join(root, "files")
    os.makedirs(files)
    split_table(base_dir, name, parts, files, shuffle_key)
    return root, files


def _rounded(df, col):
    return df.withColumn(col, F.round(col, 6))


def test_seller_summary_stream_with_restart(spark, sf_dir):
    root, files = staged_source(sf_dir, "order_history", 4, "order_id")
    incoming = os.path.join(root, "incoming")
    os.makedirs(incoming)
    names = sorted(os.listdir(files))
    schema = read_table(spark, sf_dir, "order_history").schema
    out = os.path.join(root, "out")
    for name in names[:2]:
        os.link(os.path.join(files, name), os.path.join(incoming, name))
    SellerSummaryStream(spark, out).run(incoming, schema, max_files_per_trigger=1)
    for name in names[2:]:
        os.link(os.path.join(files, name), os.path.join(incoming, name))
    stream = SellerSummaryStream(spark, out)
    stream.run(incoming, schema, max_files_per_trigger=1)
    want = _rounded(jobs.seller_daily_summary(spark, sf_dir), "revenue")
    got = _rounded(stream.result(), "revenue").select(want.columns)
    assert_same_rows(spark_rows(got)[1], spark_rows(want)[1], "streamed summary")


def test_summary_stream_writes_few_files_a_day(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="vitrine-stream-")
    SellerSummaryStream(spark, out).run(os.path.join(sf_dir, "order_history.parquet"), read_table(spark, sf_dir, "order_history").schema)
    stored = spark.read.parquet(os.path.join(out, "latest"))
    assert len(stored.inputFiles()) <= 2 * stored.select("sp_day").distinct().count()

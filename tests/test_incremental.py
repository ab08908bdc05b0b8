"""Loading slices together, one by one, in reverse or twice gives the same table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine.operators import landed_tables as L
from vitrine.operators.ledger import pending_slices
from vitrine.plans import jobs
from vitrine.plans.incremental import load_pending
from vitrine.sources.sinks import read_slices
from vitrine.sources.tables import Tables

LEDGER = "seller_id bigint, table_name string, process_date date, processed_to_bq boolean, last_bq_processing timestamp"


def _load(spark, landed, sellers, table, groups):
    out = tempfile.mkdtemp(prefix="vitrine-loads-")
    for days in groups:
        slices = [(s.seller_id, table, day, False, None) for s in sellers.collect() for day in days]
        load_pending(landed, sellers, spark.createDataFrame(slices, LEDGER), table, out)
    rows = read_slices(spark, os.path.join(out, table)).drop("process_time")
    return sorted(map(str, rows.select(sorted(rows.columns)).collect()))


@pytest.mark.parametrize("table, dataset", [("orders", "orders"), ("items_visits", "visits")])
def test_order_and_repetition_of_loads_do_not_matter(spark, sf_dir, table, dataset):
    tables = Tables(spark, sf_dir)
    landed = tables.landed_pages.where(F.col("dataset") == dataset)
    days = [r.landing_day for r in landed.select("landing_day").distinct().orderBy("landing_day").limit(3).collect()]
    landed = landed.where(F.col("landing_day").isin(days)).cache()
    sellers = tables.seller_accounts.join(landed.select("store_name").distinct(), "store_name", "left_semi").cache()
    together = _load(spark, landed, sellers, table, [days])
    assert together
    assert _load(spark, landed, sellers, table, [[d] for d in reversed(days)]) == together
    assert _load(spark, landed, sellers, table, [days, days[:1]]) == together


def test_a_load_keeps_its_table_rejects_and_ledger(spark, sf_dir):
    tables = Tables(spark, sf_dir)
    out = tempfile.mkdtemp(prefix="vitrine-loads-")
    want = L.shipping_costs(tables.landed_pages, tables.seller_accounts)
    first = jobs.load_shipping_costs(spark, sf_dir, out_root=out)
    rows = sorted(map(str, first.collect()))
    assert rows == sorted(map(str, want.rows.select(first.columns).collect())) and rows
    rejects = os.path.join(out, "rejects", "items_shipping_cost")
    assert read_slices(spark, rejects).count() == want.rejects.count()
    ledger = read_slices(spark, os.path.join(out, "ingest_ledger"))
    marks = sorted(map(str, ledger.collect()))
    assert marks and pending_slices(ledger).isEmpty()
    # A later run stamp would show in rows and marks if anything were loaded again.
    again = jobs.load_shipping_costs(spark, sf_dir, "2025-02-01T00:00:00+00:00", out)
    assert sorted(map(str, again.collect())) == rows
    assert sorted(map(str, read_slices(spark, os.path.join(out, "ingest_ledger")).collect())) == marks


def test_a_day_without_rows_clears_its_slice(spark):
    out = tempfile.mkdtemp(prefix="vitrine-loads-")
    rows = spark.sql("SELECT 'a' AS sku, date'2025-01-01' AS day UNION ALL SELECT 'b', date'2025-01-01'")
    assert jobs.replace_day(rows, "profile", "day", "2025-01-01", out).count() == 2
    assert jobs.replace_day(rows.where("sku = 'c'"), "profile", "day", "2025-01-01", out).count() == 0


def test_ledger_jobs_go_on_from_the_kept_ledger(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="vitrine-ledger-")
    jobs.register_slices(spark, sf_dir, out_root=out)
    assert not pending_slices(read_slices(spark, os.path.join(out, "ingest_ledger"))).isEmpty()
    n_rows = jobs.mark_slices_loaded(spark, sf_dir, out_root=out).count()
    kept = read_slices(spark, os.path.join(out, "ingest_ledger"))
    assert kept.count() == n_rows and pending_slices(kept).isEmpty()

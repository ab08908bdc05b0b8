"""Jobs that keep a table between runs, read back after one run and after the next."""

import datetime as dt
import os
import tempfile

import pytest
from vitrine.plans import jobs
from vitrine.plans.refresh import import_external_orders_job
from vitrine.sources.landed import number_batches, read_landed_files
from vitrine.sources.sinks import read_slices, write_landed_batches
from vitrine.sources.tables import Tables

RESPONSES = "search_id bigint, q string, search_day date, body string"
D1, D2 = dt.date(2024, 12, 30), dt.date(2024, 12, 31)
BODY = '{"shopping": [{"title": "x", "price": "R$ 1,00"}]}'


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="vitrine-kept-")


def test_profiles_are_added_once(spark, sf_dir, root):
    known = Tables(spark, sf_dir).competitor_profiles
    added = jobs.refresh_competitor_profiles(spark, sf_dir, out_root=root).count()
    assert added and jobs.refresh_competitor_profiles(spark, sf_dir, "2025-02-01T00:00:00+00:00", root).count() == added
    kept = spark.read.parquet(os.path.join(root, "competitor_profiles"))
    assert kept.count() == kept.select("competitor_seller_id").distinct().count() == known.count() + added
    assert known.exceptAll(kept).count() == 0


def test_landed_files_replace_their_day_only(spark, root):
    columns = "store_name string, dataset string, landing_day date, file_name string, position int, element string"
    rows = lambda day, n, mark: spark.createDataFrame([("a b", "visits", day, f"f{i // 700}", i % 700, f'"{mark}{i}"') for i in range(n)], columns)
    write_landed_batches(number_batches(rows(D1, 3, "old").unionByName(rows(D2, 1200, "old"))), root)
    write_landed_batches(number_batches(rows(D2, 1100, "new")), root)
    back = read_landed_files(spark, root).collect()
    files = {}
    for r in back:
        assert r.store_name == "a b" and r.dataset == "visits"
        files.setdefault((r.landing_day, r.file_name), []).append((r.position, r.element))
    assert sorted((day, len(x)) for (day, _), x in files.items()) == [(D1, 3), (D2, 100), (D2, 500), (D2, 500)]
    whole = sorted((x for (day, _), x in files.items() if day == D2), key=lambda x: int(x[0][1].strip('"')[3:]))
    assert [e for x in whole for _, e in sorted(x)] == [f'"new{i}"' for i in range(1100)]


def test_landed_files_are_written_by_many_tasks(spark, root):
    columns = "store_name string, dataset string, landing_day date, batch int, position int, element string"
    write_landed_batches(spark.createDataFrame([(f"s{i}", "visits", D1, 0, 0, "1") for i in range(60)], columns), root)
    # A file's name begins with the number of the task that wrote it.
    tasks = {os.path.basename(f).split("-")[1] for f in spark.read.text(root).inputFiles()}
    assert len(tasks) >= 4


def test_numbered_batches_are_written(spark, sf_dir, root):
    batches = jobs.land_batches(spark, sf_dir, root)
    assert read_landed_files(spark, os.path.join(root, "landed")).count() == batches.count()


def test_external_orders_replace_the_import_day(spark, root):
    export = lambda *ids: spark.createDataFrame([(str(i), "x") for i in ids], "`Order ID` string, other string")
    import_external_orders_job(export(1, 2), root + "/t", "2024-12-30")
    import_external_orders_job(export(3), root + "/t", "2024-12-31")
    assert [r.order_id for r in import_external_orders_job(export(4), root + "/t", "2024-12-31").collect()] == [4]
    assert sorted(r.order_id for r in read_slices(spark, root + "/t").collect()) == [1, 2, 4]

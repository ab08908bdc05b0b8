"""Slice replacement: touched (day, seller) slices are swapped whole, everything else is kept."""

import datetime as dt
import os
import tempfile

from vitrine.sources.sinks import create_table_if_absent, read_slices, replace_slices

SCHEMA = "correspondent_date date, seller_id bigint, item_id string, price double"
D1, D2 = dt.date(2024, 12, 30), dt.date(2024, 12, 31)


def _key(row):
    return row[0], row[1] is None, row[1] or 0, row[2]


def _rows(table):
    return sorted(((r.correspondent_date, r.seller_id, r.item_id, r.price) for r in table.collect()), key=_key)


def test_replace_keeps_other_slices_and_clears_empty_ones(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="vitrine-slices-"), "prices")
    first = spark.createDataFrame([
        (D1, 1, "a", 1.0), (D1, 2, "b", 2.0), (D2, 1, "c", 3.0), (D2, 2, "d", 4.0), (D2, None, "e", 5.0),
    ], SCHEMA)
    replace_slices(first, path, ["correspondent_date", "seller_id"])
    assert _rows(read_slices(spark, path)) == _rows(first)

    # Seller 1 on D2 gets new rows, seller 2 on D1 is reloaded from nothing, the rest stays.
    second = spark.createDataFrame([(D2, 1, "c", 30.0), (D2, 1, "f", 6.0)], SCHEMA)
    slices = spark.createDataFrame([(D2, 1), (D1, 2)], "correspondent_date date, seller_id bigint")
    replace_slices(second, path, ["correspondent_date", "seller_id"], slices)
    got = _rows(read_slices(spark, path))
    assert got == sorted([(D1, 1, "a", 1.0), (D2, 1, "c", 30.0), (D2, 1, "f", 6.0), (D2, 2, "d", 4.0),
                          (D2, None, "e", 5.0)], key=_key)
    # Only the day folders are partitions; the seller is a column inside them.
    assert sorted(n for n in os.listdir(path) if n.startswith("correspondent_date=")) == [
        "correspondent_date=2024-12-30", "correspondent_date=2024-12-31"]
    assert not [n for n in os.listdir(os.path.dirname(path)) if n.startswith("_rewrite-")]

    # The slice of rows without a seller is replaced too, not kept beside the new rows.
    third = spark.createDataFrame([(D2, None, "g", 7.0)], SCHEMA)
    replace_slices(third, path, ["correspondent_date", "seller_id"])
    assert [r for r in _rows(read_slices(spark, path)) if r[1] is None] == [(D2, None, "g", 7.0)]


def test_replace_single_column_slices(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="vitrine-slices-"), "profile")
    replace_slices(spark.createDataFrame([(D1, 1, "a", 1.0)], SCHEMA), path, ["correspondent_date"])
    replace_slices(spark.createDataFrame([(D2, 2, "b", 2.0)], SCHEMA), path, ["correspondent_date"])
    replace_slices(spark.createDataFrame([(D1, 3, "c", 3.0)], SCHEMA), path, ["correspondent_date"])
    assert _rows(read_slices(spark, path)) == [(D1, 3, "c", 3.0), (D2, 2, "b", 2.0)]


def test_created_table_is_empty_readable_and_fillable(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="vitrine-slices-"), "empty")
    create_table_if_absent(spark, path, SCHEMA, ["correspondent_date", "seller_id"])
    assert _rows(read_slices(spark, path)) == []
    replace_slices(spark.createDataFrame([(D1, 1, "a", 1.0)], SCHEMA), path, ["correspondent_date", "seller_id"])
    assert _rows(read_slices(spark, path)) == [(D1, 1, "a", 1.0)]


def test_naming_the_touched_days_keeps_all_other_slices(spark, tmp_path):
    path, schema = str(tmp_path / "named_days"), "day date, seller_id long, v int"
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    replace_slices(spark.createDataFrame([(first, 1, 1), (first, 2, 2), (second, 1, 3)], schema), path, ["day", "seller_id"])
    replace_slices(spark.createDataFrame([(first, 1, 9)], schema), path, ["day", "seller_id"], days=[first])
    kept = read_slices(spark, path).select("day", "seller_id", "v").collect()
    assert sorted(map(tuple, kept)) == [(first, 1, 9), (first, 2, 2), (second, 1, 3)]

"""Landed API responses: scanning, classification and the landed-file reader.

A landed file is one JSON array of responses. Each element is an object of the API's shape,
a list of objects, the literal ``null`` (a failed request) or a quoted error text. The stored
``landed_pages`` table holds one row per element with its file and position; ``read_landed_files``
builds the same rows straight from a folder of landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import jsoncols as J

LANDED_COLUMNS = ("store_name", "dataset", "landing_day", "file_name", "position", "element")


def classify(landed: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed element as VARIANT), ``kind`` and ``error_text``."""
    parsed = landed.withColumn("v", J.parse("element"))
    parsed = parsed.withColumn("kind", J.kind("element", "v"))
    return parsed.withColumn("error_text", F.when(F.col("kind") == "string", J.string_value("v")))


def scan_landed_json(landed: DataFrame) -> DataFrame:
    """Every landed element with its parse outcome; mixed files keep all their rows."""
    return classify(landed).select(*LANDED_COLUMNS, "kind", "error_text")


def landed_quality_summary(landed: DataFrame) -> DataFrame:
    """Elements, files and stores per (dataset, landing day, kind)."""
    scanned = scan_landed_json(landed)
    return scanned.groupBy("dataset", "landing_day", "kind").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.countDistinct("file_name").alias("n_files"),
        F.countDistinct("store_name").alias("n_stores"),
    )


def _path_value(col):
    """A partition value from a file URI: undo the URI escaping, then the partition-name escaping."""
    once = F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))
    return F.url_decode(F.replace(once, F.lit("+"), F.lit("%2B")))


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Read landed files laid out as ``store_name=<store>/dataset=<dataset>/date=YYYY-MM-DD/<file>``.

    Each file is read whole as text (one JSON array), parsed once to VARIANT and exploded with
    its positions, so a file that mixes objects, nulls, lists and error strings keeps every
    element. Files must stay small (the landing writer caps them at 500 elements).
    """
    raw = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"))
    )
    items = raw.withColumn("arr", J.parse("value")).select(
        "path",
        "file_name",
        F.posexplode(J.get("arr", "$", "array<variant>")).alias("position", "item"),
    )
    return items.select(
        _path_value(F.regexp_extract("path", r"store_name=([^/]+)/", 1)).alias("store_name"),
        _path_value(F.regexp_extract("path", r"dataset=([^/]+)/", 1)).alias("dataset"),
        F.to_date(F.regexp_extract("path", r"date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("landing_day"),
        "file_name",
        F.col("position").cast("int").alias("position"),
        F.to_json("item").alias("element"),
    )


def number_batches(landed: DataFrame, batch_size: int = 500) -> DataFrame:
    """Renumber each (store, dataset, day) in (file_name, position) order into batches of ``batch_size``.

    The running index is a file offset (a window over the day's files, one row per file) plus the
    element's rank inside its file (a window over one file, at most a few hundred rows), so no
    window ever holds a whole store-day.
    """
    day = ["store_name", "dataset", "landing_day"]
    ranked = landed.withColumn(
        "_in_file", F.row_number().over(Window.partitionBy(*day, "file_name").orderBy("position")) - 1)
    files = landed.groupBy(*day, "file_name").agg(F.count(F.lit(1)).alias("_n"))
    files = files.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*day).orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    idx = ranked.join(files.drop("_n"), [*day, "file_name"]).withColumn("_idx", F.col("_offset") + F.col("_in_file"))
    return idx.select(
        *day,
        F.floor(F.col("_idx") / batch_size).cast("int").alias("batch"),
        F.pmod(F.col("_idx"), F.lit(batch_size)).cast("int").alias("position"),
        "element",
    )

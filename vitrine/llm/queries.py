"""Corpus jobs over a folder of tables: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import exact_dedup, lexical, manifest, mixing, near_dedup, packing, quality, repeats, tokens, url_rules
from vitrine.llm import personal_data as personal_data_spans
from vitrine.sources.tables import read_table


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the training mix takes each document, sources weighed 5, 2, 1 in turn."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for each group of texts that are equal but for white space."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of each document and whether it stays, by its own and its host's failures."""
    return quality.judge_documents(read_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in each document: counts per kind, a digest of the plain kinds, all spans."""
    found = personal_data_spans.personal_spans(read_table(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, plain), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the crawl rules allow, and the rule that decided."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(read_table(spark, base_dir, "pages"), rules)


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of each document with digests of its ids and of the text that they decode to."""
    encoded = tokens.encode_documents(read_table(spark, base_dir, "documents"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def _without_repeats(spark: SparkSession, base_dir: str, kind: repeats.Passages) -> DataFrame:
    return repeats.remove_repeats(read_table(spark, base_dir, "documents"), kind).withColumn("kept_sha256", F.sha2("kept", 256))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without stretches of 100 bytes that stood in the corpus before."""
    left = _without_repeats(spark, base_dir, repeats.BYTES)
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that stood in the corpus before."""
    left = _without_repeats(spark, base_dir, repeats.WORDS)
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, and which one stays."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    packed = packing.pack_documents(read_table(spark, base_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle proofs of all documents by language, and an audit that notices each altered character count."""
    docs = read_table(spark, base_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    digest = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    leaves = docs.select("doc_id", F.col("lang").alias("group"), digest(F.col("n_chars")).alias("leaf"),
                         F.when(altered, digest(F.col("n_chars") + 1)).alias("seen"))
    proven = manifest.prove_rows(leaves, ["doc_id"])
    beside = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    audited = proven.withColumn("folded_root", manifest.fold(F.coalesce("seen", "leaf"), F.col("proof")))
    return audited.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = read_table(spark, base_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return lexical.best_documents(read_table(spark, base_dir, "documents"), items).withColumnRenamed("query_id", "item_id")

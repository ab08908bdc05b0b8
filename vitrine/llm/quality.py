"""Quality rules on documents and on the hosts they come from.

A document fails by rule when it has few words or repeats itself. Failures are then added up per
host, each host's failure rate is drawn towards the corpus by a beta prior fitted to all hosts'
rates, and documents of hosts that mostly fail go too. Small hosts are judged mostly by the prior,
so a few bad documents don't condemn them. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import SPACE, WORD, staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"


#: A window's place in its text fills the lower bits beside its hash; no string has more words.
PLACE_BITS = 31


def _with_measures(rows: DataFrame) -> DataFrame:
    """Adds the measures of column ``_text`` (not null) and drops helper columns."""
    trimmed = F.btrim("_text", F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))
    counted = rows.withColumn("_words", words).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    window = lambda i: F.xxhash64(F.get("_hashes", i), F.get("_hashes", i + 1), F.get("_hashes", i + 2))
    starts = F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0)))
    # Sorted, windows that are found twice stand side by side. Plain numbers sort fast but have room
    # for a part of the hash only, so whole hashes decide among the few that this leaves.
    packed = F.sort_array(F.transform(starts, lambda _, i: F.shiftleft(window(i).bitwiseAND(F.lit(0xFFFFFFFF)), PLACE_BITS) + i))
    gap = F.lit(1 << PLACE_BITS)
    near = F.filter("_packed", lambda w, i: (F.get("_packed", i + 1) - w < gap) | (w - F.get("_packed", i - 1) < gap))
    place = lambda w: w.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    whole = F.sort_array(F.transform(near, lambda w: F.struct(window(place(w)).alias("h"), place(w).alias("at"))))
    twice = F.filter("_whole", lambda w, i: (w["h"] == F.get("_whole", i + 1)["h"]) | (w["h"] == F.get("_whole", i - 1)["h"]))
    found = counted.withColumn("_packed", packed).withColumn("_whole", whole).withColumn("_found", F.transform(twice, lambda w: w["at"]))
    covered = F.array_distinct(F.flatten(F.transform("_found", lambda i: F.array(i, i + 1, i + 2))))
    lines = found.withColumn("_lines", F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(WORD)))
    return lines.select(
        *rows.columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed.

    A null text has no words and fails. A null host is a host of its own.
    """
    rows = docs.select("doc_id", F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("_text"))
    return _with_measures(rows).drop("_text")


def host_rates(measured: DataFrame) -> DataFrame:
    """One row per host: host, n_docs, n_failed and failure_rate, drawn towards the fitted prior.

    The prior Beta(a, b) matches mean and variance of the hosts' own rates. Where these don't vary
    more than chance allows, or there is one host, the prior weighs as much as a mean host.
    """
    failed = F.sum(F.col("base_failed").cast("long"))
    hosts = staged(measured.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), failed.alias("n_failed")), "quality-hosts")
    moments = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(F.col("n_failed") / F.col("n_docs")).alias("var"),
        F.avg(1 / F.col("n_docs")).alias("chance"), F.avg("n_docs").alias("docs"))
    spread = F.col("mean") * (1 - F.col("mean"))
    between = F.col("var") - spread * F.col("chance")
    prior = moments.select(F.struct("mean", F.when(between > 0, F.greatest(spread / between - 1, F.lit(1.0))).otherwise(F.col("docs")).alias("weight")).alias("prior"))
    return hosts.withColumn("prior", prior.scalar()).select(
        "host", "n_docs", "n_failed",
        ((F.col("n_failed") + F.col("prior.mean") * F.col("prior.weight")) / (F.col("n_docs") + F.col("prior.weight"))).alias("failure_rate"))


def _judged(measured: DataFrame, rates: DataFrame, max_failure_rate: float) -> DataFrame:
    hosts = rates.select(F.col("host").alias("_host"), "failure_rate")
    return measured.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host").withColumn(
        "kept", ~F.col("base_failed") & (F.col("failure_rate") <= max_failure_rate))


def judge_documents(docs: DataFrame, host: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """``measures`` of every document with its host's failure_rate and the verdict ``kept``."""
    measured = staged(measures(docs, host), "quality-measures")
    return _judged(measured, host_rates(measured), max_failure_rate)


def good_documents(docs: DataFrame, host: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns and no others.

    Texts are measured twice, once for the hosts and once for the rows, rather than stored.
    """
    rates = host_rates(measures(docs, host))
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("_text"))
    judged = _judged(_with_measures(rows), rates, max_failure_rate)
    # Always true, but only known at run time: Spark would otherwise move the filter below the measures
    # and work them out anew wherever the condition names them.
    return judged.where(F.when(F.monotonically_increasing_id() >= 0, F.col("kept"))).select("row.*")

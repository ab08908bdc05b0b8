"""Exact duplicates by content-defined chunk recipes.

Each text, white space deleted, is cut into chunks where its content says so, and every chunk is
replaced by an identifier: a 64-bit hash with the SHA-256 digest that verifies it. Equal chunks get
equal identifiers wherever they stand, so documents are equal exactly when their ordered lists of
identifiers (recipes) are. Only recipes, about a fortieth of the text, cross the network; texts stay
where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import SPACE, staged

#: A chunk ends at the first sentence end after 512 characters, or after 4,096 characters.
CHUNK = r"(?s).{511,4095}?[.!?]|.{1,4096}"


def recipes(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars (of the original text), text_sha256 (white space deleted) and recipe.

    A null text counts as empty and has an empty recipe.
    """
    text = F.coalesce("text", F.lit(""))
    bare = docs.select("doc_id", F.length(text).cast("long").alias("n_chars"),
                       F.regexp_replace(text, SPACE + "+", "").alias("bare"))
    chunks = F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0))
    identifier = lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("check"))
    return bare.select("doc_id", "n_chars", F.sha2("bare", 256).alias("text_sha256"), F.transform(chunks, identifier).alias("recipe"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most characters stays, then the smallest doc_id. Null and
    empty texts equal each other and all-space texts. Rows that repeat the doc_id that stays are
    all marked kept; ``unique_documents`` returns one of them.
    """
    rows = staged(recipes(docs), "recipes")
    groups = rows.groupBy("recipe").agg(
        F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("best"),
        F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256")


def unique_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; rows repeated whole stay once."""
    stays = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE + "+", "")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_key"), F.sha2(bare, 256).alias("_text"))
    same = F.col("_key").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_sha"))
    return rows.join(stays, same).dropDuplicates(["_id", "_sha"]).select("_row.*")

"""Exact de-duplication of texts that holds up when one text is very common.

Copies are combined in three steps, each a grouped aggregate on the whole
normalised text:

1. every task combines its own copies before anything is shuffled,
2. the rest meets in groups of (digest, text, salt), so the copies of one text
   are spread over ``SALTS`` groups,
3. the winners of the salted groups, at most ``SALTS`` per text, are combined.

Each document then looks up its group by (digest, salt).  Texts are compared
in full in every combining step, so two texts are never taken for copies
because of their digest; if two different texts did share a SHA-256 digest,
the job stops rather than mix them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.row_keys import with_keys

#: Groups that the copies of one text are spread over; one bit of a long each.
SALTS = 64

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def salt(row_id: Column) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int")


def combine(rows: DataFrame, *key: str) -> DataFrame:
    """Smallest ``_id`` and row count of each key, one row per salt that occurs.

    ``rows`` has ``_id``, ``_salt`` and the key columns.  The result can be
    joined back on key and salt without any group meeting in one place.
    """
    salted = rows.groupBy(*key, "_salt").agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_n"))
    whole = salted.groupBy(*key).agg(F.min("_id").alias("keep_id"), F.sum("_n").alias("group_size"),
                                     F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"))
    return whole.withColumn("_salt", F.explode(F.expr(
        f"filter(sequence(0, {SALTS - 1}), s -> (shiftright(_salts, s) & 1L) = 1L)"))).drop("_salts")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy that stays for its group.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256``.  The smallest
    id of equal texts stays.  Null and empty texts are equal.  Rows that share
    an id are each returned; further columns of ``docs`` are ignored.  An empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text")).select(
        "_id", "_text", F.unhex(F.sha2("_text", 256)).alias("_digest"), salt(F.col("_id")).alias("_salt"))
    winners = combine(rows, "_digest", "_text").groupBy("_digest", "_salt").agg(
        F.min("keep_id").alias("keep_id"), F.min("group_size").alias("group_size"), F.count(F.lit(1)).alias("_texts"))
    clash = F.raise_error(F.lit("two different texts share one SHA-256 digest")).cast("bigint")
    return rows.select("_id", "_digest", "_salt").join(winners, ["_digest", "_salt"]).select(
        F.col("_id").alias(id_col), F.when(F.col("_texts") > 1, clash).otherwise(F.col("keep_id")).alias("keep_id"),
        "group_size", (F.col("_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no smaller id holds, all columns kept.

    Rows without an id come after the others, and one of each text stays.
    """
    keyed, key = with_keys(docs, id_col)
    kept = group_copies(keyed, key, text_col).where("kept").select(F.col(key).alias("_kept_id"))
    return keyed.join(kept, keyed[key] == kept["_kept_id"], "left_semi").select(*docs.columns)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    return group_copies(spark.read.parquet(f"{tables}/documents.parquet"))

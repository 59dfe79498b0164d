"""Turn raw documents into token ids for training, stage by stage.

Each stage takes the documents its predecessor kept, written and read again as
Parquet, so a lost executor or a failed stage never sends the work back to the
start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm.byte_bpe import encode_documents, multilingual
from pricelens.llm.exact_dedup import drop_copies
from pricelens.llm.mixing import mixed_documents
from pricelens.llm.quality_rules import keep_good
from pricelens.llm.shingle_join import keep_one_of_each
from pricelens.runtime import materialize


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring the sources to their target weights; some documents are used twice."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode every document: doc_id and ids."""
    return encode_documents(docs, multilingual())


STAGES = [("quality", quality), ("exact_copies", exact_copies), ("near_copies", near_copies), ("mixing", mixing),
          ("tokens", tokens)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"corpus-{name}")
    return docs

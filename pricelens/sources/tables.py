"""Readers for the stored tables the workflow consumes.

Raw sale lines are read with a declared schema in which every sale column is
text, exactly as delivered; typing happens in the cleaning operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelens.config import SALE_COLUMNS

RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SALE_COLUMNS]
)

LANDING_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("declared_sha256", T.StringType()),
    T.StructField("observed_sha256", T.StringType()),
])

APPRAISALS_SCHEMA = T.StructType([
    T.StructField("appraisal_id", T.LongType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("tax_year", T.IntegerType()),
    T.StructField("land_value", T.DoubleType()),
    T.StructField("improvement_value", T.DoubleType()),
    T.StructField("appraised_on", T.DateType()),
])

MARKET_ANCHORS_SCHEMA = T.StructType([
    T.StructField("anchor_id", T.LongType()),
    T.StructField("anchor_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
])

MODEL_CANDIDATES_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.LongType()),
    T.StructField("candidate_name", T.StringType()),
    T.StructField("target_strategy", T.StringType()),
    T.StructField("high_price_weight", T.DoubleType()),
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_child_weight", T.DoubleType()),
    T.StructField("row_share", T.DoubleType()),
    T.StructField("column_share", T.DoubleType()),
    T.StructField("l2_penalty", T.DoubleType()),
    T.StructField("l1_penalty", T.DoubleType()),
])

SALES_EXTRACTS_SCHEMA = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "house_sales": RAW_SALES_SCHEMA,
    "sales_extracts": SALES_EXTRACTS_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "appraisals": APPRAISALS_SCHEMA,
    "market_anchors": MARKET_ANCHORS_SCHEMA,
    "model_candidates": MODEL_CANDIDATES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; known tables are read by their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_raw_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sale lines with every sale column as text."""
    return read_table(spark, base_dir, "house_sales")


def read_delivered_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sale lines with the columns and types the table really has, for audits."""
    return spark.read.parquet(table_path(base_dir, "house_sales"))

"""Table and summary sinks, and reloading a written ledger by its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("sale_key", T.LongType()), T.StructField("property_id", T.StringType()),
    T.StructField("sale_date", T.StringType()), T.StructField("zipcode", T.StringType()),
    T.StructField("observed_price", T.DoubleType()), T.StructField("fair_value_hat", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()), T.StructField("upper_bound", T.DoubleType()),
    T.StructField("interval_width", T.DoubleType()), T.StructField("q_hat", T.DoubleType()),
    T.StructField("support_score", T.DoubleType()), T.StructField("slice_risk_level", T.StringType()),
    T.StructField("evidence_strength", T.StringType()), T.StructField("valuation_gap", T.DoubleType()),
    T.StructField("anomaly_flag", T.StringType()), T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("data_quality_flag", T.StringType()),
])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` (Parquet by default; CSV gets a header)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.format(fmt).save(path)
    return path


def read_ledger(spark: SparkSession, path: str, schema: T.StructType = LEDGER_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Read a written ledger by its declared schema; a missing path is an error."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        raise FileNotFoundError(f"no ledger at {path}")
    reader = spark.read.schema(schema)
    df = reader.option("header", True).csv(path) if fmt == "csv" else reader.format(fmt).load(path)
    return df.select(*[f.name for f in schema.fields])


def write_summary(df: DataFrame, path: str) -> str:
    """Write summary records (nested structs and arrays kept) as JSON lines."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def read_summary(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)

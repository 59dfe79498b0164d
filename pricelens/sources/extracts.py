"""Delivered CSV extracts, read by their headers.

Senders order and spell the columns as they like, so a file's fields are
placed by its own header.  Each file's text is one row: Python's CSV reader
cuts it into records, a few files at a time, and everything after that is column
expressions.  A single file must fit in one task.
"""

from __future__ import annotations

import csv
import io
import re
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.config import SALE_COLUMNS
from pricelens.functions.parsing import trim_all

# Field texts that stand for a missing value.
MISSING_VALUES = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
]
BYTE_ORDER_MARK = "\ufeff"
_LONE_RETURN = re.compile(r"\r(?!\n)")


def csv_records(body: str | None) -> list[list[str]] | None:
    """The records of a CSV text, header first; blank lines are left out.

    Records end in LF or CRLF.  A carriage return alone belongs to its value.
    """
    if body is None:
        return None
    csv.field_size_limit(sys.maxsize)
    text, stand_in = body.removeprefix(BYTE_ORDER_MARK), None
    if _LONE_RETURN.search(text):
        stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
        text = _LONE_RETURN.sub(stand_in, text)
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    return [[value.replace(stand_in, "\r") for value in record] for record in records] if stand_in else records


# Pickled rows reach a worker a hundred at a time; an Arrow batch would hold the records of ten thousand files at once.
_records = F.udf(csv_records, T.ArrayType(T.ArrayType(T.StringType())), useArrow=False)


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """CSV files under ``path`` as ``file_name`` and whole-text ``body``."""
    files = spark.read.text(path, wholetext=True)
    return files.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"), F.col("value").alias("body"))


def split_extracts(extracts: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``absent_columns`` and later ``records``.

    ``header`` holds trimmed lower-case names.  All three are null for a file
    without text; an empty text has an empty header.
    """
    cut = extracts.withColumn("_all", _records("body"))
    header = F.transform(F.coalesce(F.get("_all", F.lit(0)), F.array().cast("array<string>")), lambda c: F.lower(trim_all(c)))
    return cut.withColumns({
        "header": F.when(F.col("_all").isNotNull(), header),
        "records": F.when(F.size("_all") > 0, F.slice("_all", 2, F.size("_all"))).otherwise(F.col("_all")),
    }).withColumn("absent_columns", F.sort_array(F.array_except(F.array(*map(F.lit, SALE_COLUMNS)), "header"))).drop("_all")


def too_long(record: Column, header: Column) -> Column:
    """A record with more fields than the header cannot be placed."""
    return F.size(record) > F.size(header)


def _numbered(files: DataFrame) -> DataFrame:
    """One row per record of the accepted files, numbered from 1."""
    return (files.where(F.size("absent_columns") == 0)
            .select("extract_id", "header", F.posexplode("records").alias("_pos", "record"))
            .withColumn("line_no", (F.col("_pos") + 1).cast("bigint")))


def extract_lines(files: DataFrame) -> DataFrame:
    """The sale columns of every record that fits its header, as delivered text."""
    def value(name: str) -> Column:
        text = F.get("record", (F.array_position("header", name) - 1).cast("int"))
        return F.when(~text.isin(MISSING_VALUES), text).alias(name)

    return _numbered(files).where(~too_long(F.col("record"), F.col("header"))).select(
        "extract_id", "line_no", *[value(c) for c in SALE_COLUMNS])


def set_aside_lines(files: DataFrame) -> DataFrame:
    """Records with more fields than their header, for a look by hand."""
    return _numbered(files).where(too_long(F.col("record"), F.col("header"))).select("extract_id", "line_no", "record")


def extract_manifest(files: DataFrame) -> DataFrame:
    """One row per file: size, digest, what intake takes from it, and its first delivery.

    ``status`` is 'empty' without text, 'rejected' when a sale column is
    absent, else 'accepted'.  Equal texts are found by digest; the digests are
    combined before the join, so a file sent very often costs one row there.
    """
    accepted = F.coalesce(F.size("absent_columns") == 0, F.lit(False))
    long_records = F.size(F.filter("records", lambda r: too_long(r, F.col("header"))))
    rows = files.select(
        "extract_id", "file_name", F.octet_length("body").cast("bigint").alias("size_bytes"),
        F.sha2(F.encode("body", "UTF-8"), 256).alias("sha256"),
        F.when(F.col("body").isNull(), "empty").when(accepted, "accepted").otherwise("rejected").alias("status"),
        "absent_columns",
        F.when(accepted, F.size("records") - long_records).otherwise(0).cast("bigint").alias("sale_lines"),
        F.when(accepted, long_records).otherwise(0).cast("bigint").alias("set_aside_lines"))
    first = rows.where(F.col("sha256").isNotNull()).groupBy("sha256").agg(F.min("extract_id").alias("first_extract_id"))
    return rows.join(first, "sha256", "left").select(
        "extract_id", "file_name", "size_bytes", "sha256", "status", "absent_columns", "sale_lines", "set_aside_lines",
        "first_extract_id")

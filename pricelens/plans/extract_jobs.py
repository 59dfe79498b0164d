"""Intake of delivered CSV extracts: their sale lines and a manifest of the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.runtime import materialize, spread
from pricelens.sources import extracts
from pricelens.sources.tables import read_table


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.split_extracts(spread(read_table(spark, base_dir, "sales_extracts")))


def extract_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What arrived, which files lack sale columns and which were sent before; written as a table."""
    return materialize(extracts.extract_manifest(_files(spark, base_dir)), "extract_manifest")


def extract_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines of every complete file.

    Files lacking columns, and records with too many fields, are each written
    to a table of their own.
    """
    files = _files(spark, base_dir)
    materialize(files.where(F.size("absent_columns") > 0).select("extract_id", "file_name", "absent_columns"),
                "extracts_lacking_columns")
    materialize(extracts.set_aside_lines(files), "extract_lines_set_aside")
    return extracts.extract_lines(files)

"""Assessor appraisals: resolve revisions, and use them as stand-in fair values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["property_id", "tax_year"]


# The ordering (appraised_on, appraisal_id) packed into one decimal(38,0):
# days since the epoch times 2^64 plus the id shifted to be non-negative.
# A fixed-width value keeps both aggregations hash-based; a struct maximum
# would force a sort of every row before the map-side combine.
_ID_SPAN = 2 ** 64
_ID_SHIFT = 2 ** 63


def _dec(n: int):
    return F.lit(Decimal(n)).cast("decimal(38,0)")


def _order_key(date_col: str, id_col: str):
    days = F.unix_date(F.col(date_col)).cast("decimal(38,0)")
    return (days * _dec(_ID_SPAN) + (F.col(id_col).cast("decimal(38,0)") + _dec(_ID_SHIFT))).cast("decimal(38,0)")


def _key_parts(key):
    rest = F.pmod(key, _dec(_ID_SPAN))
    appraisal_id = (rest - _dec(_ID_SHIFT)).cast("bigint")
    days = ((key - rest) / _dec(_ID_SPAN)).cast("int")
    return F.date_from_unix_date(days), appraisal_id


def latest_appraisals(appraisals: DataFrame) -> DataFrame:
    """One row per (property_id, tax_year): the latest appraisal (ties to the
    larger appraisal_id), with row and distinct-version counts.

    Two aggregations with map-side combining replace a window, so a property
    with very many revisions never lands whole in one task: the first groups
    by value pair, the second by key.
    """
    by_version = appraisals.withColumn("_ord", _order_key("appraised_on", "appraisal_id")).groupBy(
        *KEY, "land_value", "improvement_value").agg(F.max("_ord").alias("_ord"), F.count(F.lit(1)).alias("_rows"))
    per_key = by_version.groupBy(*KEY).agg(
        F.max("_ord").alias("_ord"), F.max_by("land_value", "_ord").alias("land_value"),
        F.max_by("improvement_value", "_ord").alias("improvement_value"),
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    appraised_on, appraisal_id = _key_parts(F.col("_ord"))
    return per_key.select(
        *KEY, appraisal_id.alias("appraisal_id"), "land_value", "improvement_value", appraised_on.alias("appraised_on"),
        (F.col("land_value") + F.col("improvement_value")).alias("total_value"),
        F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"))


def appraisal_fair_values(sales: DataFrame, appraisals: DataFrame, out_col: str = "fair_value_hat") -> DataFrame:
    """Append the property's current total appraisal for the sale year."""
    cur = latest_appraisals(appraisals).select(
        F.col("property_id").alias("_pid"), F.col("tax_year").alias("_year"), F.col("total_value").alias(out_col))
    joined = sales.join(cur, (sales["property_id"] == cur["_pid"]) & (F.year(sales["sale_date"]) == cur["_year"]), "left")
    return joined.drop("_pid", "_year")


LATEST_APPRAISALS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY property_id, tax_year ORDER BY appraised_on DESC, appraisal_id DESC) AS rn,
         count(*) OVER (PARTITION BY property_id, tax_year) AS n_rows
  FROM appraisals
),
versions AS (
  SELECT property_id, tax_year, count(*) AS n_versions
  FROM (SELECT DISTINCT property_id, tax_year, land_value, improvement_value FROM appraisals) GROUP BY ALL
)
SELECT r.property_id, r.tax_year, appraisal_id, land_value, improvement_value, appraised_on,
       land_value + improvement_value AS total_value, n_rows, v.n_versions
FROM ranked r JOIN versions v USING (property_id, tax_year) WHERE rn = 1"""

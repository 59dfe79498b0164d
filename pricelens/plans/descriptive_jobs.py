"""Descriptive jobs over clean sales: distributions, trends and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import diagnostics
from pricelens.plans.prepare import prepare_sales


def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.price_histogram(prepare_sales(spark, base_dir).table)


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.monthly_trend(prepare_sales(spark, base_dir).table)


def spatial_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.spatial_prices(prepare_sales(spark, base_dir).table)


def seeded_sample(spark: SparkSession, base_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    return diagnostics.seeded_sample(prepare_sales(spark, base_dir).table.select("sale_key", "price", "sqft_living"), n, seed)


def zip_price_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.zip_price_profile(prepare_sales(spark, base_dir).table)

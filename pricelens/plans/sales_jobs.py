"""Jobs over a folder of stored tables: audit, cleaning, features, splits.

Each job takes the session and the folder holding the tables and returns a
DataFrame; nothing is collected except small fitted statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import audit, cleaning, features, splits
from pricelens.operators.appraisals import appraisal_fair_values, latest_appraisals
from pricelens.operators.bands import rank_bands
from pricelens.operators.comparables import comparable_sales
from pricelens.operators.history import property_history
from pricelens.plans.prepare import prepare_sales
from pricelens.runtime import materialize
from pricelens.sources import landing
from pricelens.sources.tables import read_delivered_sales, read_raw_sales, read_table


def extract_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest and line-count audit of every landed file, written as a table; so are the files to look at before intake."""
    found = materialize(landing.extract_file_audit(read_table(spark, base_dir, "landing_files"),
                                                   read_raw_sales(spark, base_dir).select("file_id")), "extract_file_audit")
    materialize(landing.files_not_ok(found), "extract_files_not_ok")
    return found


def raw_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = audit.normalize_headers(read_delivered_sales(spark, base_dir))
    audit.require_columns(raw)
    return materialize(audit.raw_quality_report(raw), "raw_quality_report")


def contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered columns against the contract, written as a table; an absent column then stops the job."""
    raw = read_delivered_sales(spark, base_dir)
    report = materialize(audit.contract_check(raw), "contract_check")
    audit.require_columns(raw)
    return report


def property_sale_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale beside the property's previous sale and the appraisal in force."""
    return property_history(prepare_sales(spark, base_dir).cleaning.clean, read_table(spark, base_dir, "appraisals"))


def nearest_comparables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest earlier sales of like homes beside each sale."""
    return comparable_sales(prepare_sales(spark, base_dir).cleaning.clean)


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.duplicate_count(read_raw_sales(spark, base_dir))


def missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.missingness(read_raw_sales(spark, base_dir))


def range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.range_violations(read_raw_sales(spark, base_dir))


def label_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.label_violations(read_raw_sales(spark, base_dir))


def _decoded(spark, base_dir):
    return cleaning.decode_lines(read_raw_sales(spark, base_dir))


def decode_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decoded(spark, base_dir).select("line_id", "waterfront", "view", "condition")


def extract_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decoded(spark, base_dir).select("line_id", "grade")


def parse_sale_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decoded(spark, base_dir).select("line_id", "sale_date")


def coerce_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decoded(spark, base_dir).select("line_id", "property_id", "price", "sqft_living", "sqft_basement",
                                            "yr_renovated", "lat", "long", "zipcode")


def dedupe_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.sale_lines(prepare_sales(spark, base_dir).cleaning.sales)


def invalid_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.invalid_flags(prepare_sales(spark, base_dir).cleaning.sales)


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    res = prepare_sales(spark, base_dir).cleaning
    return cleaning.iqr_outliers(res.sales, res.fences)


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean sales; they and the invalid sales, with their reasons, are written as tables."""
    cleaning = prepare_sales(spark, base_dir).cleaning
    materialize(cleaning.rejected, "rejected_sales")
    return materialize(cleaning.clean, "clean_sales")


def rejected_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(prepare_sales(spark, base_dir).cleaning.rejected, "rejected_sales")


def cleaning_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_sales(spark, base_dir).cleaning.summary()


def _table(spark, base_dir):
    return prepare_sales(spark, base_dir).featured


def sale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    features.assert_no_leakage(features.predictive_features())
    return _table(spark, base_dir).select(*features.SALE_FEATURE_COLUMNS)


def age_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir).select("sale_key", "house_age", "renovated_flag", "years_since_renovation",
                                          "renovation_recency")


def area_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir).select("sale_key", "total_sqft", "living_to_lot_ratio", "basement_share",
                                          "bathrooms_per_bedroom", "sqft_per_floor", "relative_living_area",
                                          "relative_lot_size")


def geo_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir).select("sale_key", "lat_bin", "long_bin", "geo_cell", "build_decade")


def anchor_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepare_sales(spark, base_dir)
    return features.anchor_distances(prep.cleaning.clean, prep.anchors)


def interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir).select("sale_key", "grade_living_interaction", "location_grade_interaction",
                                          "waterfront_view_score", "sale_month_sin", "sale_month_cos", "sale_quarter")


def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir).select("sale_key", "seq", "split")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.split_summary(_table(spark, base_dir))


def expanding_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_table(spark, base_dir).where(F.col("split").isin("train", "validation"))
            .select("sale_key", "fold", "train_rows"))


def rank_bands_of_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_bands(_table(spark, base_dir).select("sale_key", "price", "seq"), "price", ["seq"]).select(
        "sale_key", "price_band")


def latest_appraisal_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_appraisals(read_table(spark, base_dir, "appraisals"))


def appraisal_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return appraisal_fair_values(_table(spark, base_dir).select("sale_key", "property_id", "sale_date"),
                                 read_table(spark, base_dir, "appraisals")).select("sale_key", "fair_value_hat")

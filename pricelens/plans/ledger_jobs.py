"""Calibration, ledger and diagnostics jobs on the assessor's stand-in values.

These jobs value each clean sale by the property's current appraisal for
the sale year, with the zip code as the segment; they exercise intervals,
flags and diagnostics independently of any fitted model.  The same
operators run on model fair values in the full valuation run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.config import ALPHA, MIN_PRICE_BAND_SAMPLES, MIN_SEGMENT_SAMPLES
from pricelens.functions.ranking import conformal_k
from pricelens.operators import conformal, diagnostics, ledger
from pricelens.operators.bands import prediction_band, rank_bands
from pricelens.operators.features import add_sale_features
from pricelens.plans.prepare import prepare_sales, with_appraisal_values
from pricelens.runtime import checkpoint_dir, materialize
from pricelens.sources.sinks import read_ledger, read_summary, write_summary, write_table

CALIBRATION_SPLITS = ("train", "validation")


# The earlier state of the ledger that revisions are counted from.
REVISION_CUTOFF = "2015-07-01 00:00:00"


def _calibrated(spark: SparkSession, base_dir: str, recorded_before: str | None = None):
    prep = prepare_sales(spark, base_dir, recorded_before)
    if "appraisal_calibration" not in prep.extras:
        scored = with_appraisal_values(prep, spark).withColumn("segment", F.col("zipcode"))
        cal = conformal.calibrate(scored, F.col("split").isin(*CALIBRATION_SPLITS), segment_col="segment")
        intervals = conformal.apply_intervals(scored, cal, segment_col="segment")
        prep.extras["appraisal_calibration"] = (cal, intervals)
    return prep, prep.extras["appraisal_calibration"]


def _ledger_table(spark, base_dir, recorded_before: str | None = None) -> DataFrame:
    prep, (cal, intervals) = _calibrated(spark, base_dir, recorded_before)
    if "appraisal_ledger" not in prep.extras:
        enriched = ledger.enrich_anomalies(intervals, cal.g)
        prep.extras["appraisal_ledger"] = materialize(
            ledger.property_ledger(enriched, ledger.PRICING_LEDGER_COLUMNS + ["price_band", "segment", "seq"]), "ledger")
    return prep.extras["appraisal_ledger"]


def band_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    _, (cal, _) = _calibrated(spark, base_dir)
    return spark.createDataFrame([(cal.edges, cal.n_calibration)], "edges array<double>, n_calibration bigint")


def prediction_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    prep, (cal, intervals) = _calibrated(spark, base_dir)
    return intervals.select("sale_key", prediction_band("fair_value_hat", cal.edges).alias("price_band"))


def conformal_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepare_sales(spark, base_dir)
    scored = with_appraisal_values(prep, spark)
    calib = scored.where(F.col("split").isin(*CALIBRATION_SPLITS) & F.col("fair_value_hat").isNotNull()).select(
        F.abs(F.col("price") - F.col("fair_value_hat")).alias("residual"))
    q = conformal.conformal_quantile(calib, "residual", ALPHA)
    return spark.createDataFrame([(q["n"], q["k"], q["g"])], "n bigint, k bigint, g double")


def slice_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    _, (cal, _) = _calibrated(spark, base_dir)
    return cal.slices


def local_conformal_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    _, (_, intervals) = _calibrated(spark, base_dir)
    return intervals.select("sale_key", "fair_value_hat", "price_band", "band_q_hat", "segment_q_hat", "band_support_n",
                            "segment_support_n", "q_hat", "lower_bound", "upper_bound", "interval_width")


def _test_rows(spark, base_dir):
    _, (_, intervals) = _calibrated(spark, base_dir)
    return intervals.where(F.col("split") == "test")


def interval_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return conformal.interval_quality(_test_rows(spark, base_dir))


def holdout_band_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return conformal.holdout_band_coverage(_test_rows(spark, base_dir))


def calibration_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record on the intervals' calibration, written as JSON with its band edges nested and read back."""
    _, (cal, intervals) = _calibrated(spark, base_dir)
    test = intervals.where(F.col("split") == "test")
    quality = conformal.interval_quality(test).first()
    bands = {r["price_band"]: r["coverage"] for r in conformal.holdout_band_coverage(test).collect()}
    mean_q = intervals.agg(F.avg("q_hat")).first()[0]
    row = ("local_conformal", float(cal.alpha), cal.g, [float(e) for e in cal.edges], cal.min_band, cal.min_segment,
           mean_q, quality["empirical_coverage"], quality["average_interval_width"],
           bands.get("Q5", quality["empirical_coverage"]))
    summary = spark.createDataFrame([row], "method string, alpha double, g double, edges array<double>, "
                                           "min_price_band_samples bigint, min_segment_samples bigint, mean_q_hat double, "
                                           "empirical_coverage double, average_interval_width double, q5_coverage double")
    path = f"{checkpoint_dir(spark).rstrip('/')}/pricelens-summaries/calibration-{uuid.uuid4().hex}"
    write_summary(summary, path)
    return read_summary(spark, path, summary.schema)


def pricing_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ledger_table(spark, base_dir).select(*ledger.PRICING_LEDGER_COLUMNS)


def ledger_revisions(spark: SparkSession, base_dir: str, cutoff: str = REVISION_CUTOFF) -> DataFrame:
    """What deliveries since ``cutoff`` changed: sales added, withdrawn or flagged otherwise.

    Both ledgers are written tables, each cleaned, split and calibrated on its own lines.
    """
    return ledger.ledger_revisions(_ledger_table(spark, base_dir, cutoff), _ledger_table(spark, base_dir))


def top_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.top_anomalies(_ledger_table(spark, base_dir))


def anomaly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.anomaly_counts(_ledger_table(spark, base_dir))


def anomaly_casebook(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.anomaly_casebook(_ledger_table(spark, base_dir))


def case_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.case_examples(_ledger_table(spark, base_dir))


# What the slice tables read of the ledger and of the features.
FRAME_LEDGER_COLUMNS = ["sale_key", "seq", "zipcode", "observed_price", "fair_value_hat", "lower_bound", "upper_bound",
                        "interval_width", "anomaly_flag"]
FRAME_FEATURES = ["sale_key", "sqft_living", "grade", "house_age", "renovated_flag", "living_to_lot_ratio",
                  "distance_to_west_core"]


def _frame(spark, base_dir) -> DataFrame:
    prep = prepare_sales(spark, base_dir)
    if "appraisal_frame" not in prep.extras:
        led = _ledger_table(spark, base_dir).select(*FRAME_LEDGER_COLUMNS)
        seg = F.when(F.col("zipcode").isNotNull(), F.concat(F.lit("zip_"), F.col("zipcode")))
        features = add_sale_features(prep.cleaning.clean, prep.anchors).select(*FRAME_FEATURES)
        prep.extras["appraisal_frame"] = materialize(diagnostics.diagnostic_frame(led, features, seg), "frame")
    return prep.extras["appraisal_frame"]


def diagnostic_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return _frame(spark, base_dir).select("sale_key", "segment_label", "price_band", "abs_error", "ape",
                                          "within_interval", "house_age", "living_to_lot_ratio")


def error_by_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.error_by_slice(_frame(spark, base_dir))


def coverage_by_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.coverage_by_slice(_frame(spark, base_dir))


def anomalies_by_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.anomalies_by_slice(_frame(spark, base_dir))


def segment_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.segment_profiles(_frame(spark, base_dir))


def slice_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _frame(spark, base_dir)
    return diagnostics.slice_extremes(diagnostics.error_by_slice(f), diagnostics.coverage_by_slice(f),
                                      diagnostics.anomalies_by_slice(f))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    from pricelens.operators.metrics import regression_metrics as metrics
    prep = prepare_sales(spark, base_dir)
    scored = with_appraisal_values(prep, spark).where(F.col("fair_value_hat").isNotNull())
    return metrics(scored, "price", "fair_value_hat", ["split"])


def upper_tail_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    from pricelens.operators.metrics import upper_tail_metrics as tail
    prep = prepare_sales(spark, base_dir)
    scored = with_appraisal_values(prep, spark).where(F.col("fair_value_hat").isNotNull())
    return tail(scored, "price", "fair_value_hat", ["split"])


def ledger_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the pricing ledger as a table, then read it back by its declared schema."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/pricelens-ledgers/{uuid.uuid4().hex}"
    write_table(pricing_ledger(spark, base_dir), path)
    return read_ledger(spark, path).select("sale_key", "anomaly_flag", "anomaly_score", "fair_value_hat", "observed_price")

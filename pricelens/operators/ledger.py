"""Pricing anomalies and the property ledger: one row per clean sale.

A sale is flagged when its observed price lies outside its interval; the
score is the gap to the fair value over the interval width.  Support,
slice risk and evidence strength say how far the verdict can be trusted.
The first matching rule wins in every classification.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.config import (
    FLAG_INSUFFICIENT, FLAG_OVER, FLAG_UNDER, FLAG_WITHIN, MIN_PRICE_BAND_SAMPLES, MIN_SEGMENT_SAMPLES,
    MODERATE_SCORE, RISK_HIGH_RATIO, RISK_HIGH_SUPPORT, RISK_MEDIUM_RATIO, RISK_MEDIUM_SUPPORT, STRONG_SCORE,
    STRONG_SUPPORT,
)
from pricelens.functions.geo import round_half_even


def anomaly_columns(price: str = "price", fair: str = "fair_value_hat") -> dict[str, Column]:
    gap = F.col(price) - F.col(fair)
    width = F.col("interval_width")
    flag = (F.when(F.col(fair).isNull(), F.lit(FLAG_INSUFFICIENT))
            .when(F.col(price) < F.col("lower_bound"), F.lit(FLAG_UNDER))
            .when(F.col(price) > F.col("upper_bound"), F.lit(FLAG_OVER))
            .otherwise(F.lit(FLAG_WITHIN)))
    return {"valuation_gap": gap, "anomaly_score": F.when(width != 0, F.try_divide(gap, width)), "anomaly_flag": flag}


def support_score(min_segment: int = MIN_SEGMENT_SAMPLES, min_band: int = MIN_PRICE_BAND_SAMPLES) -> Column:
    seg = F.least(F.lit(1.0), F.col("segment_support_n") / F.lit(float(min_segment)))
    band = F.least(F.lit(1.0), F.col("band_support_n") / F.lit(float(min_band)))
    return round_half_even((seg + band) / F.lit(2.0), 3)


def risk_level(g: float, fair: str = "fair_value_hat") -> Column:
    ratio = F.col("q_hat") / F.lit(max(g, 1e-9))
    s = F.col("support_score")
    return (F.when(F.col(fair).isNull() | (ratio >= RISK_HIGH_RATIO) | (s < RISK_HIGH_SUPPORT), F.lit("high"))
            .when((ratio >= RISK_MEDIUM_RATIO) | (s < RISK_MEDIUM_SUPPORT), F.lit("medium"))
            .otherwise(F.lit("low")))


def evidence_strength(fair: str = "fair_value_hat") -> Column:
    a = F.abs(F.col("anomaly_score"))
    return (F.when(F.col(fair).isNull(), F.lit(FLAG_INSUFFICIENT))
            .when((a >= STRONG_SCORE) & (F.col("support_score") >= STRONG_SUPPORT), F.lit("strong"))
            .when(a >= MODERATE_SCORE, F.lit("moderate"))
            .otherwise(F.lit("limited")))


def why_flagged(price: str = "price") -> Column:
    flag = F.col("anomaly_flag")
    return (F.when(flag == FLAG_OVER, F.concat(F.lit("Observed price is "), F.format_number(F.col(price) - F.col("upper_bound"), 0),
                                               F.lit(" above the upper bound of its expected range.")))
            .when(flag == FLAG_UNDER, F.concat(F.lit("Observed price is "), F.format_number(F.col("lower_bound") - F.col(price), 0),
                                               F.lit(" below the lower bound of its expected range.")))
            .when(flag == FLAG_WITHIN, F.lit("Observed price lies within its expected range."))
            .otherwise(F.lit("No fair value: too few earlier sales to value this sale.")))


def confidence_note() -> Column:
    risk = F.col("slice_risk_level")
    return (F.when(F.col("anomaly_flag") == FLAG_INSUFFICIENT,
                   F.lit("Abstained: the sale falls in the warm-up period before any model could be trained."))
            .when(risk == "high", F.lit("Low confidence: the interval is wide or thinly supported for this slice."))
            .when(risk == "medium", F.lit("Moderate confidence: the slice is somewhat wider or less supported than average."))
            .otherwise(F.lit("High confidence: the slice is well supported and close to the global calibration.")))


def enrich_anomalies(intervals: DataFrame, g: float, price: str = "price", fair: str = "fair_value_hat",
                     min_segment: int = MIN_SEGMENT_SAMPLES, min_band: int = MIN_PRICE_BAND_SAMPLES) -> DataFrame:
    df = intervals.withColumns(anomaly_columns(price, fair))
    df = df.withColumn("support_score", support_score(min_segment, min_band))
    df = df.withColumn("slice_risk_level", risk_level(g, fair))
    df = df.withColumn("evidence_strength", evidence_strength(fair))
    return df.withColumns({"why_flagged": why_flagged(price), "confidence_note": confidence_note()})


PRICING_LEDGER_COLUMNS = [
    "sale_key", "property_id", "sale_date", "zipcode", "observed_price", "fair_value_hat", "lower_bound",
    "upper_bound", "interval_width", "q_hat", "support_score", "slice_risk_level", "evidence_strength",
    "valuation_gap", "anomaly_flag", "anomaly_score", "data_quality_flag",
]

# The full ledger layout, with the segment, band, notes and drivers.
FULL_LEDGER_COLUMNS = [
    "sale_key", "property_id", "sale_date", "zipcode", "observed_price", "fair_value_hat", "lower_bound",
    "upper_bound", "interval_width", "segment_label", "sqft_living", "grade", "house_age", "predicted_price_band",
    "q_hat", "support_score", "slice_risk_level", "confidence_note", "why_flagged", "evidence_strength",
    "valuation_gap", "anomaly_flag", "anomaly_score", "top_drivers", "data_quality_flag",
]


def property_ledger(enriched: DataFrame, columns=PRICING_LEDGER_COLUMNS) -> DataFrame:
    """Project the enriched table to the ledger layout; absent columns are skipped."""
    df = enriched.withColumns({
        "property_id": F.col("property_id").cast("string"),
        "sale_date": F.date_format("sale_date", "yyyy-MM-dd"),
        "observed_price": F.col("price"),
    })
    if "price_band" in df.columns and "predicted_price_band" not in df.columns:
        df = df.withColumnRenamed("price_band", "predicted_price_band")
    return df.select(*[c for c in columns if c in df.columns])


def ledger_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sales that only one ledger holds, or that both hold under different flags."""
    def version(ledger: DataFrame, name: str) -> DataFrame:
        return ledger.select("sale_key", F.lit(True).alias(f"_{name}"), F.col("anomaly_flag").alias(f"{name}_flag"),
                             F.col("lower_bound").alias(f"{name}_lower_bound"), F.col("upper_bound").alias(f"{name}_upper_bound"))

    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "withdrawn")
              .when(~F.col("old_flag").eqNullSafe(F.col("new_flag")), "flag_changed"))
    both = version(old, "old").join(version(new, "new"), "sale_key", "full").withColumn("change", change)
    return both.where(F.col("change").isNotNull()).select(
        "sale_key", "change", "old_flag", "new_flag", "old_lower_bound", "new_lower_bound", "old_upper_bound", "new_upper_bound")


def explained_ledger(ledger: DataFrame, comparables: DataFrame, history: DataFrame) -> DataFrame:
    """Each ledger row with sentences on its flag and how far to trust it, and the sales to hold it against.

    ``breach`` is the distance to the bound that the price passes: 0 inside the
    interval, null without one.  A sale has a handful of comparables, so their
    median is exact.
    """
    price, lower, upper = F.col("observed_price"), F.col("lower_bound"), F.col("upper_bound")
    breach = F.when(lower.isNotNull() & upper.isNotNull(), F.greatest(price - upper, lower - price, F.lit(0.0)))
    near = comparables.groupBy("sale_key").agg(F.count(F.lit(1)).alias("n_comparables"),
                                               F.median("comparable_price").alias("median_comparable_price"))
    notes = ledger.withColumns({"breach": breach, "why_flagged": why_flagged("observed_price"), "confidence_note": confidence_note()})
    return (notes.join(near, "sale_key", "left").join(history.select("sale_key", "previous_price"), "sale_key", "left")
            .withColumn("n_comparables", F.coalesce("n_comparables", F.lit(0)).cast("bigint"))
            .select("sale_key", "anomaly_flag", "slice_risk_level", "observed_price", "lower_bound", "upper_bound", "breach",
                    "why_flagged", "confidence_note", "n_comparables", "median_comparable_price", "previous_price"))

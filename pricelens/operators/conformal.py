"""Split-conformal intervals with local half-widths by predicted-price band
and by segment.

Residuals of calibration sales (out-of-fold fair values of the train and
validation periods) give a global half-width g.  Each band and segment gets
its own order statistic, shrunk towards g by how well the slice is
supported and floored at g, so local intervals only ever widen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.config import ALPHA, MIN_PRICE_BAND_SAMPLES, MIN_SEGMENT_SAMPLES
from pricelens.functions.ranking import conformal_k, conformal_rank, exact_quantile_row, join_null_safe, order_statistics
from pricelens.runtime import materialize
from pricelens.operators.bands import band_edges, prediction_band, rank_bands


def conformal_quantile(residuals: DataFrame, value_col: str = "residual", alpha: float = ALPHA) -> dict:
    """g = the min(n, k+1)-th smallest residual, k = ceil((n+1)(1-alpha)).

    Fails when there are no residuals.  Returns {n, k, g}.
    """
    rows = order_statistics(residuals, value_col, lambda n: conformal_rank(n, alpha), name="conformal").collect()
    if not rows or not rows[0]["n"]:
        raise ValueError("no calibration residuals: cannot compute a conformal quantile")
    n = int(rows[0]["n"])
    k = int(residuals.sparkSession.range(1).select(conformal_k(F.lit(n), alpha)).first()[0])
    return {"n": n, "k": k, "g": float(rows[0]["value"])}


def slice_calibration(calib: DataFrame, g: float, band_col: str = "price_band", segment_col: str = "segment",
                      alpha: float = ALPHA, min_band: int = MIN_PRICE_BAND_SAMPLES,
                      min_segment: int = MIN_SEGMENT_SAMPLES) -> DataFrame:
    """Per (slice_type, slice_value): count, shrink_weight, slice_q,
    local_q_hat = max(g, w*slice_q + (1-w)*g) and mean_abs_residual.

    Bands and segments share one grouped order-statistic pass; a null slice
    value is its own group.
    """
    long = calib.select("residual", F.explode(F.array(
        F.struct(F.lit("price_band").alias("slice_type"), F.col(band_col).cast("string").alias("slice_value")),
        F.struct(F.lit("segment").alias("slice_type"), F.col(segment_col).cast("string").alias("slice_value")),
    )).alias("_s")).select("_s.slice_type", "_s.slice_value", "residual").where(F.col("residual").isNotNull())
    q = order_statistics(long, "residual", lambda n: conformal_rank(n, alpha),
                         group_cols=["slice_type", "slice_value"], name="slice_conformal")
    means = long.groupBy("slice_type", "slice_value").agg(F.avg("residual").alias("mean_abs_residual"))
    t = join_null_safe(q, means, ["slice_type", "slice_value"]).select(
        "slice_type", "slice_value", F.col("n").alias("count"), F.col("value").alias("slice_q"), "mean_abs_residual")
    m = F.when(F.col("slice_type") == "price_band", F.lit(float(min_band))).otherwise(F.lit(float(min_segment)))
    w = F.least(F.lit(1.0), F.col("count") / m)
    local = w * F.col("slice_q") + (F.lit(1.0) - w) * F.lit(g)
    return t.select("slice_type", "slice_value", F.col("count").cast("bigint"), w.alias("shrink_weight"), "slice_q",
                    F.when(local < F.lit(g), F.lit(g)).otherwise(local).alias("local_q_hat"), "mean_abs_residual")


@dataclass
class Calibration:
    g: float
    n: int
    k: int
    edges: list
    n_calibration: int
    slices: DataFrame
    alpha: float
    min_band: int
    min_segment: int


def calibrate(scored: DataFrame, calibration_filter, value_col: str = "fair_value_hat", price_col: str = "price",
              segment_col: str = "segment", alpha: float = ALPHA, min_band: int = MIN_PRICE_BAND_SAMPLES,
              min_segment: int = MIN_SEGMENT_SAMPLES) -> Calibration:
    """Fit g, band edges and the slice tables on the calibration rows."""
    calib = scored.where(calibration_filter & F.col(value_col).isNotNull()).select(
        F.col(value_col).alias("_f"), F.abs(F.col(price_col) - F.col(value_col)).alias("residual"),
        F.col(segment_col).alias("_segment"))
    cq = conformal_quantile(calib, "residual", alpha)
    edges, n_cal = band_edges(calib, "_f")
    calib = calib.withColumn("_band", prediction_band("_f", edges))
    slices = materialize(slice_calibration(calib, cq["g"], "_band", "_segment", alpha, min_band, min_segment), "slices")
    return Calibration(g=cq["g"], n=cq["n"], k=cq["k"], edges=edges, n_calibration=n_cal, slices=slices,
                       alpha=alpha, min_band=min_band, min_segment=min_segment)


def apply_intervals(scored: DataFrame, cal: Calibration, value_col: str = "fair_value_hat",
                    segment_col: str = "segment") -> DataFrame:
    """Per sale: band, slice half-widths and support, q_hat and the interval.

    The band table has at most one row per band and is broadcast; the
    segment table is joined normally, so it may grow with the data.
    """
    g = F.lit(cal.g)
    bands = cal.slices.where(F.col("slice_type") == "price_band").select(
        F.col("slice_value").alias("_bv"), F.col("local_q_hat").alias("band_q_hat"), F.col("count").alias("band_support_n"))
    segs = cal.slices.where(F.col("slice_type") == "segment").select(
        F.col("slice_value").alias("_sv"), F.col("local_q_hat").alias("segment_q_hat"), F.col("count").alias("segment_support_n"))
    df = scored.withColumn("price_band", prediction_band(value_col, cal.edges))
    df = df.join(F.broadcast(bands), df["price_band"].eqNullSafe(bands["_bv"]), "left").drop("_bv")
    df = df.withColumn("_seg_text", F.col(segment_col).cast("string"))
    df = df.join(segs, df["_seg_text"].eqNullSafe(segs["_sv"]), "left").drop("_sv", "_seg_text")
    df = df.withColumns({
        "band_q_hat": F.coalesce("band_q_hat", g), "segment_q_hat": F.coalesce("segment_q_hat", g),
        "band_support_n": F.coalesce("band_support_n", F.lit(0)).cast("bigint"),
        "segment_support_n": F.coalesce("segment_support_n", F.lit(0)).cast("bigint"),
    })
    df = df.withColumn("q_hat", F.when(F.col("band_q_hat") >= F.col("segment_q_hat"), F.col("band_q_hat"))
                       .otherwise(F.col("segment_q_hat")))
    f = F.col(value_col)
    return df.withColumns({
        "lower_bound": F.when(f.isNotNull(), f - F.col("q_hat")),
        "upper_bound": F.when(f.isNotNull(), f + F.col("q_hat")),
    }).withColumn("interval_width", F.col("upper_bound") - F.col("lower_bound"))


def covered(price_col: str = "price"):
    return F.coalesce((F.col("lower_bound") <= F.col(price_col)) & (F.col(price_col) <= F.col("upper_bound")), F.lit(False))


def interval_quality(test_rows: DataFrame, price_col: str = "price") -> DataFrame:
    """n, empirical_coverage (null bounds miss), mean and median width."""
    agg = test_rows.agg(F.count(F.lit(1)).alias("n"), F.avg(covered(price_col).cast("double")).alias("empirical_coverage"),
                        F.avg("interval_width").alias("average_interval_width"))
    med = exact_quantile_row(test_rows, "interval_width", [0.5], name="width_median")[0.5]
    return agg.withColumn("median_interval_width", F.lit(med).cast("double"))


def holdout_band_coverage(test_rows: DataFrame, price_col: str = "price", tiebreak=("seq",)) -> DataFrame:
    """Coverage and width by observed-price band recomputed within the rows given."""
    banded = rank_bands(test_rows, price_col, tiebreak, band_col="_obs_band")
    return (banded.where(F.col("_obs_band").isNotNull()).groupBy(F.col("_obs_band").alias("price_band"))
            .agg(F.count(F.lit(1)).alias("count"), F.avg(covered(price_col).cast("double")).alias("coverage"),
                 F.avg("interval_width").alias("mean_width"))
            .orderBy("price_band"))

"""Slice diagnostics, case selections and descriptive summaries of the ledger.

Slices are the segment and the observed-price band; every per-slice table
is one grouped aggregate over a long (slice_type, slice_value) projection,
and medians come from the distributed exact quantile helper.  Top-k picks
use ``orderBy(...).limit(k)``, which keeps only k rows per partition before
merging, so a flag shared by most sales never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.config import ANOMALY_FLAGS, FLAG_INSUFFICIENT, FLAG_OVER, FLAG_UNDER, FLAG_WITHIN
from pricelens.functions.geo import round_half_even
from pricelens.functions.ranking import exact_quantiles, join_null_safe
from pricelens.operators.bands import rank_bands
from pricelens.operators.conformal import covered
from pricelens.runtime import materialize

SLICES = ("segment_label", "price_band")
SLICE_NAMES = {"segment_label": "segment", "price_band": "price_band"}


def diagnostic_frame(ledger: DataFrame, features: DataFrame, segment_expr=None) -> DataFrame:
    """Ledger rows with the sale features they lack (joined on sale_key, so one
    row per ledger row), error measures and the observed-price band over all rows."""
    banded = "seq" in ledger.columns
    if banded:
        ledger = rank_bands(ledger, "observed_price", ["seq"], band_col="price_band")
    extra = [c for c in features.columns if c not in ledger.columns or c == "sale_key"]
    df = ledger.join(features.select(*extra), "sale_key", "left")
    if segment_expr is not None:
        df = df.withColumn("segment_label", segment_expr)
    err = F.abs(F.col("observed_price") - F.col("fair_value_hat"))
    df = df.withColumns({
        "abs_error": err,
        "ape": F.when(F.col("observed_price") != 0, F.lit(100.0) * err / F.col("observed_price")),
        "within_interval": covered("observed_price"),
    })
    if banded:
        return df
    df = materialize(df, "diagnostics")
    tiebreak = ["seq"] if "seq" in df.columns else ["sale_key"]
    return rank_bands(df, "observed_price", tiebreak, band_col="price_band")


def _long_slices(df: DataFrame, cols: list[str], slices=SLICES) -> DataFrame:
    return df.select(*cols, F.explode(F.array(*[
        F.struct(F.lit(SLICE_NAMES[s]).alias("slice_type"), F.col(s).cast("string").alias("slice_value")) for s in slices
    ])).alias("_s")).select("_s.slice_type", "_s.slice_value", *cols)


def _grouped_median(long: DataFrame, value: str, out: str, keys=("slice_type", "slice_value")) -> DataFrame:
    return exact_quantiles(long, value, [0.5], group_cols=list(keys), name=f"median_{out}").select(
        *keys, F.col("quantile").alias(out))


def _attach(left: DataFrame, right: DataFrame, keys=("slice_type", "slice_value")) -> DataFrame:
    return join_null_safe(left, right, list(keys), "left")


def _slice_order(df: DataFrame) -> DataFrame:
    return df.orderBy("slice_type", F.col("count").desc(), F.col("slice_value").asc_nulls_first())


def error_by_slice(frame: DataFrame) -> DataFrame:
    scored = frame.where(F.col("fair_value_hat").isNotNull()).withColumn(
        "_err", F.col("observed_price") - F.col("fair_value_hat"))
    long = _long_slices(scored, ["_err", "abs_error", "ape"])
    agg = long.groupBy("slice_type", "slice_value").agg(
        F.count(F.lit(1)).alias("count"), F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
        F.avg("abs_error").alias("mae"), F.avg("ape").alias("mape"), F.avg("_err").alias("mean_signed_error"))
    med = _grouped_median(long, "abs_error", "median_abs_error")
    out = _attach(agg, med)
    return _slice_order(out.select("slice_type", "slice_value", "count", "rmse", "mae", "mape", "median_abs_error",
                                   "mean_signed_error"))


def coverage_by_slice(frame: DataFrame) -> DataFrame:
    scored = frame.where(F.col("fair_value_hat").isNotNull())
    long = _long_slices(scored, ["within_interval", "interval_width"])
    agg = long.groupBy("slice_type", "slice_value").agg(
        F.count(F.lit(1)).alias("count"), F.avg(F.col("within_interval").cast("double")).alias("empirical_coverage"),
        F.avg("interval_width").alias("average_interval_width"))
    med = _grouped_median(long, "interval_width", "median_interval_width")
    return _slice_order(_attach(agg, med))


def _flag_counts():
    return [F.count_if(F.col("anomaly_flag") == FLAG_OVER).alias("over"),
            F.count_if(F.col("anomaly_flag") == FLAG_UNDER).alias("under"),
            F.count_if(F.col("anomaly_flag") == FLAG_WITHIN).alias("within"),
            F.count_if(F.col("anomaly_flag") == FLAG_INSUFFICIENT).alias("insufficient")]


def _rates(df: DataFrame) -> DataFrame:
    total = F.col("over") + F.col("under") + F.col("within") + F.col("insufficient")
    df = df.withColumn("count", total.cast("bigint"))
    return df.withColumns({f"{k}_rate": F.col(k) / F.col("count") for k in ("over", "under", "within", "insufficient")})


def anomalies_by_slice(frame: DataFrame) -> DataFrame:
    long = _long_slices(frame, ["anomaly_flag"]).where(F.col("slice_value").isNotNull())
    agg = _rates(long.groupBy("slice_type", "slice_value").agg(*_flag_counts()))
    return _slice_order(agg.select("slice_type", "slice_value", "over", "under", "within", "insufficient", "count",
                                   "over_rate", "under_rate", "within_rate", "insufficient_rate"))


PROFILE_MEDIANS = ["observed_price", "fair_value_hat", "sqft_living", "grade", "house_age", "living_to_lot_ratio",
                   "distance_to_west_core"]


def segment_profiles(frame: DataFrame, medians=PROFILE_MEDIANS) -> DataFrame:
    seg = frame.where(F.col("segment_label").isNotNull())
    agg = _rates(seg.groupBy("segment_label").agg(*_flag_counts(), F.avg("renovated_flag").alias("renovated_share")))
    long = seg.select("segment_label", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in medians])).alias("_m")
    ).select("segment_label", "_m.metric", "_m.value")
    q = exact_quantiles(long, "value", [0.5], group_cols=["segment_label", "metric"], name="profile_medians")
    wide = q.groupBy("segment_label").pivot("metric", medians).agg(F.first("quantile"))
    wide = wide.select("segment_label", *[F.col(m).alias(f"median_{m}") for m in medians])
    out = agg.join(wide, "segment_label", "left")
    return out.select("segment_label", "count", "renovated_share", "over_rate", "under_rate", "within_rate",
                      "insufficient_rate", *[f"median_{m}" for m in medians]).orderBy(F.col("count").desc(), "segment_label")


def _top(df: DataFrame, k: int, *order) -> DataFrame:
    return df.orderBy(*order, F.col("sale_key").asc()).limit(k)


def _ranked(df: DataFrame, case_type: str, k: int, *order) -> DataFrame:
    top = _top(df, k, *order).withColumn("case_type", F.lit(case_type))
    # k rows at most: numbering them is a bounded, single-task step.
    from pyspark.sql import Window
    w = Window.partitionBy("case_type").orderBy(*order, F.col("sale_key").asc())
    return top.withColumn("case_rank", F.row_number().over(w))


def anomaly_casebook(ledger: DataFrame) -> DataFrame:
    if ledger.limit(1).count() == 0:
        raise ValueError("the ledger is empty: no casebook to build")
    flag = F.col("anomaly_flag")
    parts = [
        _ranked(ledger.where(flag == FLAG_OVER), "over", 3, F.col("anomaly_score").desc_nulls_last()),
        _ranked(ledger.where(flag == FLAG_UNDER), "under", 3, F.col("anomaly_score").asc_nulls_last()),
        _ranked(ledger.where(flag == FLAG_WITHIN).withColumn("_abs", F.abs("anomaly_score")), "within", 2,
                F.col("_abs").asc_nulls_last()).drop("_abs"),
        _ranked(ledger.where(flag == FLAG_INSUFFICIENT), "insufficient", 1, F.col("observed_price").desc_nulls_last()),
    ]
    cols = ["case_type", "case_rank", "sale_key", "anomaly_flag", "anomaly_score", "observed_price", "fair_value_hat",
            "lower_bound", "upper_bound"]
    return reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])


def case_examples(ledger: DataFrame, n: int = 3) -> DataFrame:
    flag = F.col("anomaly_flag")
    absd = F.abs(F.col("anomaly_score"))
    parts = [
        _ranked(ledger.where(flag == FLAG_OVER).withColumn("_abs", absd), "over", n, F.col("_abs").desc_nulls_last()),
        _ranked(ledger.where(flag == FLAG_UNDER).withColumn("_abs", absd), "under", n, F.col("_abs").desc_nulls_last()),
        _ranked(ledger.where(flag == FLAG_WITHIN).withColumn("_abs", absd), "within", 1, F.col("_abs").asc_nulls_last()),
        _ranked(ledger.where(flag == FLAG_INSUFFICIENT).withColumn("_abs", absd), "insufficient", 1,
                F.col("sale_date").asc_nulls_last()),
    ]
    cols = ["case_type", "case_rank", "sale_key", "observed_price", "fair_value_hat", "anomaly_score", "lower_bound", "upper_bound"]
    df = reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])
    interval = F.when(F.col("lower_bound").isNotNull(), F.concat(
        F.format_number(round_half_even(F.col("lower_bound"), 2), 2), F.lit(" to "),
        F.format_number(round_half_even(F.col("upper_bound"), 2), 2)))
    return df.select("case_type", "case_rank", "sale_key",
                     round_half_even(F.col("observed_price"), 2).alias("observed_price"),
                     round_half_even(F.col("fair_value_hat"), 2).alias("fair_value_hat"),
                     round_half_even(F.col("anomaly_score"), 4).alias("anomaly_score"),
                     interval.alias("valuation_interval"))


def top_anomalies(ledger: DataFrame, k: int = 3) -> DataFrame:
    scored = ledger.where(F.col("anomaly_score").isNotNull()).withColumn("_abs", F.abs("anomaly_score"))
    top = _ranked(scored, "top", k, F.col("_abs").desc())
    return top.select(F.col("case_rank").alias("rank"), "sale_key", "property_id", "anomaly_score", "anomaly_flag",
                      "observed_price", "fair_value_hat")


def anomaly_counts(ledger: DataFrame) -> DataFrame:
    one = ledger.agg(*[F.count_if(F.col("anomaly_flag") == f).alias(f) for f in ANOMALY_FLAGS])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("anomaly_flag"), F.col(f).cast("bigint").alias("count")) for f in ANOMALY_FLAGS
    ])).alias("_c")).select("_c.anomaly_flag", "_c.count")


def _pick(df: DataFrame, name: str, slice_type: str, metric: str, highest: bool) -> DataFrame:
    sub = df.where((F.col("slice_type") == slice_type) & F.col("slice_value").isNotNull() & F.col(metric).isNotNull())
    order = F.col(metric).desc() if highest else F.col(metric).asc()
    return sub.orderBy(order, F.col("slice_value").asc()).limit(1).select(
        F.lit(name).alias("pick"), "slice_value", F.col(metric).cast("double").alias("value"))


def slice_extremes(errors: DataFrame, coverage: DataFrame, anomalies: DataFrame) -> DataFrame:
    picks = [
        _pick(errors, "highest_mae_segment", "segment", "mae", True),
        _pick(errors, "lowest_mae_segment", "segment", "mae", False),
        _pick(errors, "highest_mae_band", "price_band", "mae", True),
        _pick(coverage, "lowest_coverage_band", "price_band", "empirical_coverage", False),
        _pick(coverage, "lowest_coverage_segment", "segment", "empirical_coverage", False),
        _pick(anomalies, "highest_over_rate_segment", "segment", "over_rate", True),
        _pick(anomalies, "highest_over_rate_band", "price_band", "over_rate", True),
    ]
    return reduce(DataFrame.unionByName, picks)


def price_histogram(sales: DataFrame, price_col: str = "price", bins: int = 40) -> DataFrame:
    """Equal-width bins of price and of ln(price) (prices > 0), empty bins included."""
    scales = sales.select(F.explode(F.array(
        F.struct(F.lit("price").alias("scale"), F.col(price_col).cast("double").alias("x")),
        F.struct(F.lit("log_price").alias("scale"), F.when(F.col(price_col) > 0, F.log(F.col(price_col))).alias("x")),
    )).alias("_s")).select("_s.scale", "_s.x").where(F.col("x").isNotNull())
    ranges = scales.groupBy("scale").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor(F.lit(float(bins)) * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1)).cast("int")
    # One row per scale: a two-row table, broadcast to every partition.
    counted = scales.join(F.broadcast(ranges), "scale").withColumn("bin", b).groupBy("scale", "bin").agg(
        F.count(F.lit(1)).alias("count"))
    grid = ranges.select("scale", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    out = grid.join(counted, ["scale", "bin"], "left").select(
        "scale", "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"), (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    return out.orderBy("scale", "bin")


def monthly_trend(sales: DataFrame) -> DataFrame:
    df = sales.withColumn("sale_period", F.date_format("sale_date", "yyyy-MM"))
    counts = df.groupBy("sale_period").agg(F.count(F.lit(1)).alias("sales"))
    med = exact_quantiles(df, "price", [0.5], group_cols=["sale_period"], name="monthly").select(
        "sale_period", F.col("quantile").alias("median_price"))
    return counts.join(med, "sale_period", "left").orderBy("sale_period")


def spatial_prices(featured: DataFrame) -> DataFrame:
    long = featured.select("geo_cell", F.explode(F.array(
        F.struct(F.lit("price").alias("metric"), F.col("price").alias("value")),
        F.struct(F.lit("price_per_sqft").alias("metric"), F.col("price_per_sqft").alias("value")),
    )).alias("_m")).select("geo_cell", "_m.metric", "_m.value")
    q = exact_quantiles(long, "value", [0.5], group_cols=["geo_cell", "metric"], name="spatial")
    wide = q.groupBy("geo_cell").pivot("metric", ["price", "price_per_sqft"]).agg(F.first("quantile"))
    counts = featured.groupBy("geo_cell").agg(F.count(F.lit(1)).alias("sales"))
    return join_null_safe(counts, wide, ["geo_cell"], "left").select(
        "geo_cell", "sales", F.col("price").alias("median_price"), F.col("price_per_sqft").alias("median_price_per_sqft"))


def seeded_sample(sales: DataFrame, n: int, seed: int = 42, key: str = "sale_key") -> DataFrame:
    """min(n, rows) rows, each equally likely, fixed by the seed under any partitioning.

    Rows are ranked by a seeded 64-bit hash of their key; the top-k keeps k
    rows per partition before merging.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    return sales.withColumn("_h", h).orderBy("_h", key).limit(int(n)).drop("_h")


def zip_price_profile(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per zip code.

    Quantile sketches merge map-side, so a zip code holding a large share of
    sales costs no more than any other; rank error is at most 1/accuracy.
    """
    return sales.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
        "zipcode", "sales", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))

"""The model-based ledger, its explanations, and the end-to-end valuation run.

Fair values come from the chosen boosted candidate (out-of-fold for train
and validation sales, a train + validation fit for test sales); intervals
are calibrated by predicted-price band and market segment on the scored
train and validation sales.  The run writes every table under an output
folder and skips stages whose outputs already exist, so a stopped run
resumes where it stopped.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.config import ANOMALY_FLAGS, FLAG_INSUFFICIENT
from pricelens.operators import conformal, diagnostics, explain, ledger
from pricelens.plans import model_jobs, segment_jobs
from pricelens.plans.prepare import prepare_sales
from pricelens.runtime import materialize

EXPLAIN_SAMPLE = 300


def _model_scored(spark, base_dir) -> DataFrame:
    prep = prepare_sales(spark, base_dir)
    if "model_scored" not in prep.extras:
        fair = model_jobs._fair_values(spark, base_dir)["values"].select("sale_key", "fair_value_hat")
        seg = segment_jobs.segmented_table(spark, base_dir)
        prep.extras["model_scored"] = seg.join(fair, "sale_key", "left")
    return prep.extras["model_scored"]


def _model_ledger(spark, base_dir) -> tuple:
    prep = prepare_sales(spark, base_dir)
    if "model_ledger" not in prep.extras:
        scored = _model_scored(spark, base_dir)
        cal = conformal.calibrate(scored, F.col("split").isin("train", "validation"), segment_col="segment_label")
        intervals = conformal.apply_intervals(scored, cal, segment_col="segment_label")
        enriched = materialize(ledger.enrich_anomalies(intervals, cal.g), "model_ledger")
        prep.extras["model_ledger"] = (cal, enriched)
    return prep.extras["model_ledger"]


def model_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    _, enriched = _model_ledger(spark, base_dir)
    return ledger.property_ledger(enriched, ledger.FULL_LEDGER_COLUMNS)


def _explained(spark, base_dir) -> tuple:
    prep = prepare_sales(spark, base_dir)
    if "explained" not in prep.extras:
        _, enriched = _model_ledger(spark, base_dir)
        led = ledger.property_ledger(enriched, ledger.FULL_LEDGER_COLUMNS)
        scored = enriched.where(F.col("fair_value_hat").isNotNull())
        sample = diagnostics.seeded_sample(scored.select("sale_key"), EXPLAIN_SAMPLE)
        top = diagnostics.top_anomalies(led).select("sale_key")
        keys = sample.unionByName(top).distinct()
        final = model_jobs._fair_values(spark, base_dir)["final"]
        rows = prep.table.join(keys, "sale_key", "left_semi")
        vectors = final.design.transform(rows).select("sale_key", final.design.output_col)
        if final.family == "linear":
            contrib = spark.createDataFrame([], "sale_key bigint, feature string, contribution double")
            base = None
        else:
            contrib, base = explain.feature_contributions(vectors, final.model, final.design.feature_names,
                                                          final.design.output_col)
            contrib = materialize(contrib, "contributions")
        prep.extras["explained"] = (contrib, base, final)
    return prep.extras["explained"]


def feature_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _explained(spark, base_dir)[0]


def mean_abs_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return explain.mean_abs_contribution(_explained(spark, base_dir)[0])


def local_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return explain.local_drivers(_explained(spark, base_dir)[0])


def top_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    contrib, _, final = _explained(spark, base_dir)
    _, enriched = _model_ledger(spark, base_dir)
    return explain.top_drivers(enriched, explain.local_drivers(contrib), model_jobs.importance_table(spark, final))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _done(path: str) -> bool:
    return os.path.exists(os.path.join(path, "_SUCCESS")) if "://" not in path else False


def run_valuation(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Raw lines to the explained ledger and its diagnostics, all written under ``out_dir``.

    Each stage writes its table and a success marker; a stage whose table
    is already complete is read back instead of recomputed.
    """
    from pricelens.operators import audit
    from pricelens.plans import sales_jobs
    from pricelens.sources.tables import read_raw_sales
    out = out_dir.rstrip("/")
    paths = {}

    def stage(name, build):
        path = f"{out}/{name}"
        paths[name] = path
        if _done(path):
            return spark.read.parquet(path)
        return _write(build(), path)

    raw = read_raw_sales(spark, base_dir)
    audit.require_columns(audit.normalize_headers(raw))
    stage("extract_file_audit", lambda: sales_jobs.extract_file_audit(spark, base_dir))
    stage("raw_quality_report", lambda: sales_jobs.raw_quality_report(spark, base_dir))
    stage("clean_sales", lambda: sales_jobs.clean_sales(spark, base_dir))
    stage("rejected_sales", lambda: sales_jobs.rejected_sales(spark, base_dir))
    stage("sale_features", lambda: prepare_sales(spark, base_dir).table)
    stage("segments", lambda: segment_jobs.market_segmentation(spark, base_dir))
    stage("model_search", lambda: model_jobs.valuation_model_search(spark, base_dir))
    stage("fair_values", lambda: model_jobs.fair_values(spark, base_dir))
    model_jobs.store_models(spark, base_dir)
    drivers = stage("top_drivers", lambda: top_drivers(spark, base_dir))
    led = stage("ledger", lambda: model_ledger(spark, base_dir).drop("top_drivers").join(drivers, "sale_key", "left"))
    stage("feature_importance", lambda: model_jobs.feature_importance(spark, base_dir))
    stage("feature_contributions", lambda: feature_contributions(spark, base_dir))
    frame = stage("diagnostic_frame", lambda: diagnostics.diagnostic_frame(led, prepare_sales(spark, base_dir).table.drop("segment_label")))
    stage("error_by_slice", lambda: diagnostics.error_by_slice(frame))
    stage("coverage_by_slice", lambda: diagnostics.coverage_by_slice(frame))
    stage("anomalies_by_slice", lambda: diagnostics.anomalies_by_slice(frame))
    stage("segment_profiles", lambda: diagnostics.segment_profiles(frame))
    stage("anomaly_counts", lambda: diagnostics.anomaly_counts(led))
    return paths


def valuation_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run everything and return the ledger's flag counts.

    Without ``out_dir`` the tables go under the session's checkpoint folder.
    """
    if out_dir is None:
        import uuid
        from pricelens.runtime import checkpoint_dir
        out_dir = f"{checkpoint_dir(spark).rstrip('/')}/pricelens-runs/{uuid.uuid4().hex}"
    paths = run_valuation(spark, base_dir, out_dir)
    return spark.read.parquet(paths["anomaly_counts"])


def results_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model, segmentation, interval and anomaly results as (section, metric, value)."""
    prep = prepare_sales(spark, base_dir)
    search = model_jobs._search(spark, base_dir)
    fair = model_jobs._fair_values(spark, base_dir)
    seg = segment_jobs.segmentation(spark, base_dir)
    cal, enriched = _model_ledger(spark, base_dir)
    from pricelens.operators.metrics import regression_metrics
    val_row = next(r for r in search["grid"] if r["candidate_id"] == search["winner"]["candidate_id"])
    test = regression_metrics(fair["values"].where(F.col("split") == "test").join(prep.table.select("sale_key", "price"), "sale_key"),
                              "price", "fair_value_hat").first()
    tests = enriched.where(F.col("split") == "test")
    q = conformal.interval_quality(tests).first()
    counts = {r["anomaly_flag"]: r["count"] for r in diagnostics.anomaly_counts(enriched).collect()}
    imp = model_jobs.importance_table(spark, fair["final"]).limit(5).collect()
    chosen = next(g for g in seg.grid if g["k"] == seg.k)
    rows = [
        ("valuation", "model_name", search["winner"]["candidate_name"]),
        ("valuation", "validation.rmse", f"{val_row['rmse']:.2f}"), ("valuation", "validation.mae", f"{val_row['mae']:.2f}"),
        ("valuation", "validation.r2", f"{val_row['r2']:.4f}"), ("valuation", "test.rmse", f"{test['rmse']:.2f}"),
        ("valuation", "test.mae", f"{test['mae']:.2f}"), ("valuation", "test.r2", f"{test['r2']:.4f}"),
        ("segmentation", "n_clusters", str(seg.k)), ("segmentation", "silhouette_score", f"{chosen['silhouette']:.4f}"),
        ("segmentation", "davies_bouldin_index", f"{chosen['davies_bouldin']:.4f}"),
        ("uncertainty", "q_hat", f"{cal.g:.2f}"), ("uncertainty", "empirical_coverage", f"{q['empirical_coverage']:.4f}"),
        ("uncertainty", "average_interval_width", f"{q['average_interval_width']:.2f}"),
        ("uncertainty", "band_edges", json.dumps([round(e, 2) for e in cal.edges])),
    ] + [("anomalies", f"counts.{f}", str(counts.get(f, 0))) for f in ANOMALY_FLAGS] + [
        ("explainability", "top_features", json.dumps([r["feature"] for r in imp]))]
    return spark.createDataFrame(rows, "section string, metric string, value string")


def slice_diagnostics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stand-in ledger's diagnostics tables; return an index of them."""
    from pricelens.plans import ledger_jobs
    if out_dir is None:
        import uuid
        from pricelens.runtime import checkpoint_dir
        out_dir = f"{checkpoint_dir(spark).rstrip('/')}/pricelens-diagnostics/{uuid.uuid4().hex}"
    tables = {"error_by_slice": ledger_jobs.error_by_slice, "coverage_by_slice": ledger_jobs.coverage_by_slice,
              "anomalies_by_slice": ledger_jobs.anomalies_by_slice, "segment_profiles": ledger_jobs.segment_profiles,
              "slice_extremes": ledger_jobs.slice_extremes}
    rows = []
    for name, job in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df = job(spark, base_dir)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, rows bigint")

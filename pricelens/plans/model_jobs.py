"""Model jobs: candidate search, out-of-fold fair values, model families,
importances and stored models.

The fitted search and the final model are kept per session and table
folder, so the jobs that explain or store the chosen model reuse one fit.
Independent fits (candidates, folds) are submitted together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators import features as FE
from pricelens.operators import preprocessing as PP
from pricelens.operators import valuation as V
from pricelens.operators.metrics import regression_metrics
from pricelens.plans.prepare import PreparedSales, prepare_sales
from pricelens.runtime import checkpoint_dir, materialize
from pricelens.sources.tables import read_table

FIT_PARALLELISM = 8


def model_features(prep: PreparedSales) -> list[str]:
    return FE.predictive_features(include_enhanced=True)


def _candidates(spark, base_dir):
    return V.read_candidates(read_table(spark, base_dir, "model_candidates"))


def _fit(train: DataFrame, feats, family, params):
    return V.fit_valuation(train, feats, family, params)


def _search(spark: SparkSession, base_dir: str) -> dict:
    """Fit every candidate on train, score validation, rank by the tail-aware score."""
    prep = prepare_sales(spark, base_dir)
    if "search" in prep.extras:
        return prep.extras["search"]
    feats = model_features(prep)
    train, val = prep.split_rows("train"), prep.split_rows("validation")
    cands = _candidates(spark, base_dir)
    fits = V.fit_many([lambda c=c: _fit(train, feats, "boosted", c) for c in cands], FIT_PARALLELISM)
    preds = [f.predict(val.select("sale_key", "seq", "price", *[x for x in feats if x in val.columns]))
             .select("sale_key", "seq", "price", "predicted_price").withColumn("candidate_id", F.lit(c["candidate_id"]).cast("bigint"))
             for f, c in zip(fits, cands)]
    scored = materialize(reduce(DataFrame.unionByName, preds), "candidate_scores")
    ranked = V.rank_candidates(V.candidate_metrics(scored))
    grid_rows = ranked.collect()
    winner_id = grid_rows[0]["candidate_id"]
    winner = next(c for c in cands if c["candidate_id"] == winner_id)
    result = {"candidates": cands, "scored": scored, "ranked": ranked, "grid": grid_rows, "winner": winner,
              "fits": {c["candidate_id"]: f for f, c in zip(fits, cands)}, "features": feats}
    prep.extras["search"] = result
    return result


def boosted_model(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _search(spark, base_dir)
    return s["scored"].select("sale_key", "candidate_id", "predicted_price")


def rank_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _search(spark, base_dir)
    # One row per candidate: a bounded table, ranked in one task.
    return s["ranked"].withColumn("rank", F.row_number().over(
        Window.orderBy("selection_score", "rmse", "q5_mae", "candidate_id")))


def valuation_model_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The candidate grid with validation metrics, score and the winner."""
    s = _search(spark, base_dir)
    cands = spark.createDataFrame([(c["candidate_id"], c["candidate_name"], c["target_strategy"], float(c["high_price_weight"]),
                                    int(c["n_trees"]), float(c["learning_rate"]), int(c["max_depth"]))
                                   for c in s["candidates"]],
                                  "candidate_id bigint, candidate_name string, target_strategy string, high_price_weight double, "
                                  "n_trees int, learning_rate double, max_depth int")
    out = cands.join(s["ranked"], "candidate_id")
    return out.withColumn("is_winner", F.col("candidate_id") == F.lit(s["winner"]["candidate_id"])).orderBy("selection_score", "candidate_id")


def _fair_values(spark: SparkSession, base_dir: str) -> dict:
    """Out-of-fold fair values per expanding fold, and test values from a fit on
    all train and validation sales; the final model is that last fit."""
    prep = prepare_sales(spark, base_dir)
    if "fair" in prep.extras:
        return prep.extras["fair"]
    s = _search(spark, base_dir)
    winner, feats = s["winner"], s["features"]
    out, fits = V.out_of_fold_values(prep.table, prep.sizes, feats, "boosted", winner, FIT_PARALLELISM)
    out = materialize(out, "fair_values")
    result = {"values": out, "final": fits[-1], "winner": winner, "features": feats}
    prep.extras["fair"] = result
    return result


def fair_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fair_values(spark, base_dir)["values"].orderBy("seq").select("sale_key", "split", "fold", "fair_value_hat")


def _holdout_fit(spark, base_dir, family: str, params: dict | None = None):
    prep = prepare_sales(spark, base_dir)
    key = f"holdout_{family}"
    if key not in prep.extras:
        prep.extras[key] = _fit(prep.split_rows("train"), model_features(prep), family, params or {})
    return prep, prep.extras[key]


def linear_model(spark: SparkSession, base_dir: str) -> DataFrame:
    prep, fit = _holdout_fit(spark, base_dir, "linear")
    return fit.predict(prep.split_rows("validation", "test")).select("sale_key", "predicted_price")


def forest_fit(spark: SparkSession, base_dir: str) -> tuple[PreparedSales, V.FittedValuation]:
    """The prepared sales and the forest fitted on the training sales."""
    return _holdout_fit(spark, base_dir, "forest", {"n_trees": 300, "min_leaf": 2})


def forest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    prep, fit = forest_fit(spark, base_dir)
    return fit.predict(prep.split_rows("validation", "test")).select("sale_key", "predicted_price")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear, forest and boosted families on the raw target: train -> validation
    and train + validation -> test metrics, by validation RMSE."""
    prep = prepare_sales(spark, base_dir)
    feats = model_features(prep)
    raw = next((c for c in _candidates(spark, base_dir) if c["target_strategy"] == "raw"), None)
    boosted = dict(raw or {}, target_strategy="raw", high_price_weight=1.0)
    families = [("linear", {}), ("forest", {"n_trees": 300, "min_leaf": 2}), ("boosted", boosted)]
    train, val = prep.split_rows("train"), prep.split_rows("validation")
    trval, test = prep.split_rows("train", "validation"), prep.split_rows("test")
    jobs = [lambda f=f, p=p, tr=tr: _fit(tr, feats, f, p) for f, p in families for tr in (train, trval)]
    fits = V.fit_many(jobs, FIT_PARALLELISM)
    rows = []
    for i, (fam, _) in enumerate(families):
        v = regression_metrics(fits[2 * i].predict(val), "price", "predicted_price").first()
        t = regression_metrics(fits[2 * i + 1].predict(test), "price", "predicted_price").first()
        rows.append((fam, v["rmse"], v["mae"], v["mape"], v["r2"], t["rmse"], t["mae"], t["mape"], t["r2"]))
    df = spark.createDataFrame(rows, "model_name string, validation_rmse double, validation_mae double, validation_mape double, "
                                     "validation_r2 double, test_rmse double, test_mae double, test_mape double, test_r2 double")
    return df.orderBy("validation_rmse")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    final = _fair_values(spark, base_dir)["final"]
    return importance_table(spark, final)


def importance_table(spark, fitted: V.FittedValuation) -> DataFrame:
    names = fitted.design.feature_names
    if fitted.family == "linear":
        values = [abs(float(x)) for x in fitted.model.coefficients.toArray()]
    else:
        values = [float(x) for x in fitted.model.featureImportances.toArray()]
    rows = list(zip(names, values))
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.col("importance").desc(), "feature")


def tail_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepare_sales(spark, base_dir)
    train = prep.split_rows("train")
    cut = V.tail_cut(train)
    cands = _candidates(spark, base_dir)
    arr = F.array(*[F.struct(F.lit(int(c["candidate_id"])).cast("bigint").alias("candidate_id"),
                             V.tail_weight("price", cut, c["high_price_weight"]).alias("weight")) for c in cands])
    return train.select("sale_key", F.explode(arr).alias("_c")).select("sale_key", "_c.candidate_id", "_c.weight")


def target_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepare_sales(spark, base_dir)
    cands = _candidates(spark, base_dir)
    arr = F.array(*[F.struct(F.lit(int(c["candidate_id"])).cast("bigint").alias("candidate_id"),
                             V.to_model_scale(F.col("price"), c["target_strategy"]).alias("target"),
                             V.to_price_scale(V.to_model_scale(F.col("price"), c["target_strategy"]), c["target_strategy"]).alias("back"))
                    for c in cands])
    return prep.table.select("sale_key", F.explode(arr).alias("_c")).select("sale_key", "_c.candidate_id", "_c.target", "_c.back")


def _train_design(spark, base_dir):
    prep = prepare_sales(spark, base_dir)
    if "train_design" not in prep.extras:
        prep.extras["train_design"] = PP.fit_design(prep.split_rows("train"), model_features(prep))
    return prep, prep.extras["train_design"]


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepare_sales(spark, base_dir)
    from pricelens.config import NUMERIC_SALE_COLUMNS
    med = PP.fit_medians(prep.split_rows("train"), [c for c in NUMERIC_SALE_COLUMNS if c != "price"])
    return spark.createDataFrame([(c, v) for c, v in med.items()], "column_name string, median double")


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepare_sales(spark, base_dir)
    from pricelens.config import CATEGORICAL_FEATURES
    return PP.fit_modes(PP.value_counts(prep.split_rows("train"), CATEGORICAL_FEATURES))


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepare_sales(spark, base_dir)
    from pricelens.config import SEGMENT_FEATURES
    train = prep.split_rows("train")
    med = PP.fit_medians(train, SEGMENT_FEATURES)
    sc = PP.fit_scaling(train, SEGMENT_FEATURES, med)
    return spark.createDataFrame([(c, *sc[c]) for c in SEGMENT_FEATURES], "column_name string, mean double, sd double, scale double")


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepare_sales(spark, base_dir)
    from pricelens.config import CATEGORICAL_FEATURES
    design = PP.fit_design(prep.split_rows("train"), CATEGORICAL_FEATURES)
    return spark.createDataFrame(PP.one_hot_positions(design), "column_name string, category string, feature_name string, position int")


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vectors of every sale that has earlier sales to fit on: each expanding
    fold's, with preprocessing refitted on the rows before it, and the test period's
    (``fold`` null), fitted on all train and validation sales.  Warm-up sales have none."""
    prep = prepare_sales(spark, base_dir)
    feats = model_features(prep)
    sizes, table = prep.sizes, prep.table
    parts = []
    starts = [sizes["warmup"] + i * sizes["t"] for i in range(sizes["s"] + 1)]
    for i, start in enumerate(starts):
        fold = i if i < sizes["s"] else None
        d = PP.fit_design(table.where(F.col("seq") < start), feats)
        rows = table.where(F.col("seq") >= start)
        if fold is not None:
            rows = rows.where(F.col("seq") < start + sizes["t"])
        parts.append(d.transform(rows).select("sale_key", F.lit(fold).cast("int").alias("fold"),
                                              F.lit(start).cast("bigint").alias("train_rows"),
                                              F.size(F.lit(d.feature_names)).alias("n_features"), "features"))
    return reduce(DataFrame.unionByName, parts)


def score_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every clean sale with the stored final model, reloaded from disk."""
    stored = store_models(spark, base_dir)
    prep = prepare_sales(spark, base_dir)
    from pricelens.sources.models import load_valuation
    fitted = load_valuation(stored["valuation_path"])
    return fitted.predict(prep.table).select("sale_key", "predicted_price")


def store_models(spark: SparkSession, base_dir: str) -> dict:
    prep = prepare_sales(spark, base_dir)
    if "stored" not in prep.extras:
        from pricelens.sources.models import save_valuation
        import uuid
        fv = _fair_values(spark, base_dir)
        path = f"{checkpoint_dir(spark).rstrip('/')}/pricelens-models/{uuid.uuid4().hex}"
        save_valuation(fv["final"], f"{path}/valuation")
        from pricelens.plans.segment_jobs import segmentation
        from pricelens.sources.models import save_segmentation
        save_segmentation(segmentation(spark, base_dir), f"{path}/segmenter")
        prep.extras["stored"] = {"valuation_path": f"{path}/valuation", "segmenter_path": f"{path}/segmenter", "root": path}
    return prep.extras["stored"]


def model_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the final model and the segmenter, reload both, and compare their
    test-period prices and segments with the live ones."""
    stored = store_models(spark, base_dir)
    from pricelens.plans.segment_jobs import segmented_table
    from pricelens.sources.models import load_segmentation, load_valuation
    prep = prepare_sales(spark, base_dir)
    final = _fair_values(spark, base_dir)["final"]
    reloaded = load_valuation(stored["valuation_path"])
    segmenter = load_segmentation(stored["segmenter_path"])
    test = prep.split_rows("test")
    live = final.predict(test).select("sale_key", F.col("predicted_price").alias("live_price"))
    back = reloaded.predict(test).select("sale_key", F.col("predicted_price").alias("reloaded_price"))
    live_seg = segmented_table(spark, base_dir).select("sale_key", F.col("segment_label").alias("live_segment"))
    back_seg = segmenter.label(test).select("sale_key", F.col("segment_label").alias("segment_label"))
    return live.join(back, "sale_key").join(live_seg, "sale_key").join(back_seg, "sale_key").withColumn(
        "same_segment", F.col("live_segment") == F.col("segment_label")).drop("live_segment").withColumn(
        "same", F.col("live_price") == F.col("reloaded_price")).withColumn(
        "target_strategy", F.lit(reloaded.strategy)).withColumn("high_price_weight", F.lit(float(reloaded.params.get("high_price_weight") or 1.0)))

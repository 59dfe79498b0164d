"""Valuation models fitted on earlier sales, and their out-of-fold fair values.

Preprocessing is refitted on each fitting set.  Models are least squares,
random forests and MLlib's gradient-boosted trees, these with the candidate's target strategy (raw or log1p) and tail weights.  The model
search ranks candidates on the validation period; out-of-fold values come
from one fit per expanding time fold, and the test period is one more fold
trained on all train and validation sales, so no model ever sees a sale
later than the ones it prices.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.config import RANK_Q5_MAE_WEIGHT, RANK_Q5_SIGNED_WEIGHT, SEED
from pricelens.functions.ranking import exact_quantile_row
from pricelens.operators.forest import Forest, fit_forest
from pricelens.operators.metrics import regression_metrics, upper_tail_metrics
from pricelens.operators.preprocessing import Design, fit_design

MAX_CANDIDATES = 1000
# Rows per partition of a model's fitting set.  Tree learners run a few
# jobs per tree level, so a small fitting set gains nothing from many
# partitions; independent fits then run side by side instead.
ROWS_PER_FIT_PARTITION = 200_000


def to_model_scale(price, strategy: str):
    """Model-scale target: the price, or ln(1 + max(price, 0))."""
    if strategy == "raw":
        return price
    if strategy == "log1p":
        return F.log1p(F.when(price < 0, F.lit(0.0)).otherwise(price))
    raise ValueError(f"unknown target strategy {strategy!r}")


def to_price_scale(pred, strategy: str):
    """Back to the price scale: unchanged, or max(exp(p) - 1, 0)."""
    if strategy == "raw":
        return pred
    if strategy == "log1p":
        e = F.expm1(pred)
        return F.when(e < 0, F.lit(0.0)).otherwise(e)
    raise ValueError(f"unknown target strategy {strategy!r}")


def tail_cut(train: DataFrame, price_col: str = "price", quantile: float = 0.8) -> float | None:
    return exact_quantile_row(train, price_col, [quantile], name="tail_cut")[quantile]


def tail_weight(price_col: str, cut: float | None, high_price_weight: float):
    """high_price_weight at or above the cut, else 1; null when the weight is not above 1."""
    if high_price_weight is None or high_price_weight <= 1.0 or cut is None:
        return F.lit(None).cast("double")
    return F.when(F.col(price_col) >= F.lit(cut), F.lit(float(high_price_weight))).otherwise(F.lit(1.0))


def read_candidates(candidates: DataFrame) -> list[dict]:
    """The candidate grid as a short list, after checking the table is small."""
    rows = candidates.limit(MAX_CANDIDATES + 1).collect()
    if len(rows) > MAX_CANDIDATES:
        raise ValueError(f"more than {MAX_CANDIDATES} model candidates")
    return [r.asDict() for r in sorted(rows, key=lambda r: r["candidate_id"])]


def boosted_estimator(c: dict, seed: int = SEED, features_col: str = "features", label_col: str = "_y",
                      weight_col: str | None = None):
    """Squared-error boosted trees for one candidate.  MLlib has no L1/L2
    leaf penalty; column_share is a per-node feature fraction."""
    kw = dict(featuresCol=features_col, labelCol=label_col, predictionCol="_pred", lossType="squared",
              maxIter=int(c["n_trees"]), stepSize=float(c["learning_rate"]), maxDepth=int(c["max_depth"]),
              minInstancesPerNode=max(1, int(math.ceil(float(c["min_child_weight"])))),
              subsamplingRate=float(c["row_share"]), featureSubsetStrategy=repr(float(c["column_share"])),
              seed=seed, maxBins=32, cacheNodeIds=False, checkpointInterval=10)
    if weight_col:
        kw["weightCol"] = weight_col
    return GBTRegressor(**kw)


def linear_estimator(features_col: str = "features", label_col: str = "_y", weight_col: str | None = None):
    # Full one-hot blocks are collinear with the intercept, so the normal
    # equations are singular; quasi-Newton run to convergence reaches a
    # least-squares solution (fitted values are unique even if coefficients are not).
    kw = dict(featuresCol=features_col, labelCol=label_col, predictionCol="_pred", fitIntercept=True,
              regParam=0.0, standardization=False, solver="normal", maxIter=5000, tol=1e-14)
    if weight_col:
        kw["weightCol"] = weight_col
    return LinearRegression(**kw)


@dataclass
class FittedValuation:
    """A fitted model with its preprocessing and target strategy."""
    family: str
    design: Design
    model: object
    strategy: str
    params: dict

    def predict(self, df: DataFrame, out_col: str = "predicted_price") -> DataFrame:
        from pricelens.operators.least_squares import LeastSquaresModel
        if isinstance(self.model, LeastSquaresModel):
            parts = self.design.indexed(df)
            scored = parts.withColumn("_pred", self.model.prediction(self.design))
            scored = scored.drop(*[c for c in scored.columns if c.startswith(("_n_", "_c_", "_i_"))])
            return scored.withColumn(out_col, to_price_scale(F.col("_pred"), self.strategy)).drop("_pred")
        if isinstance(self.model, Forest):
            return df.join(self.model.predict(df, "sale_key", out_col), "sale_key")
        scored = self.model.transform(self.design.transform(df))
        return scored.withColumn(out_col, to_price_scale(F.col("_pred"), self.strategy)).drop("_pred", self.design.output_col)


def fit_valuation(train: DataFrame, feature_columns: list[str], family: str, params: dict | None = None,
                  price_col: str = "price", seed: int = SEED, max_categories: int | None = None) -> FittedValuation:
    """Fit preprocessing and one model on ``train``."""
    params = dict(params or {})
    strategy = params.get("target_strategy", "raw")
    design = fit_design(train, feature_columns, scale_numeric=(family == "linear"), max_categories=max_categories)
    weight = None
    if family == "forest":
        if strategy != "raw" or (params.get("high_price_weight") or 1.0) > 1.0:
            raise ValueError("a forest is fitted on plain, unweighted prices")
        model = fit_forest(train, design, price_col, n_trees=int(params.get("n_trees", 300)),
                           min_leaf=int(params.get("min_leaf", 2)), seed=seed)
        return FittedValuation(family=family, design=design, model=model, strategy=strategy, params=params)
    fitting = design.transform(train).withColumn("_y", to_model_scale(F.col(price_col), strategy))
    hpw = params.get("high_price_weight")
    if hpw is not None and hpw > 1.0:
        cut = tail_cut(train, price_col)
        fitting = fitting.withColumn("_w", tail_weight(price_col, cut, hpw))
        weight = "_w"
    if family == "linear" and not weight:
        # Unweighted least squares is solved exactly from aggregates of the design's parts.
        from pricelens.operators.least_squares import fit_least_squares
        indexed = design.indexed(train).withColumn("_y", to_model_scale(F.col(price_col), strategy))
        model = fit_least_squares(indexed, design, "_y")
        return FittedValuation(family=family, design=design, model=model, strategy=strategy, params=params)
    fitting = fitting.select(design.output_col, "_y", *([weight] if weight else []))
    n_rows = train.count()
    fitting = fitting.repartition(max(1, math.ceil(n_rows / ROWS_PER_FIT_PARTITION)))
    if family == "boosted":
        est = boosted_estimator(params, seed, design.output_col, "_y", weight)
    elif family == "linear":
        est = linear_estimator(design.output_col, "_y", weight)
    else:
        raise ValueError(f"unknown model family {family!r}")
    fitting = fitting.persist()
    try:
        model = est.fit(fitting)
    finally:
        fitting.unpersist()
    return FittedValuation(family=family, design=design, model=model, strategy=strategy, params=params)


def rank_candidates(metrics: DataFrame) -> DataFrame:
    """Order candidates by rmse + 0.20 q5_mae + 0.05 |q5 signed error|, then rmse, then q5_mae."""
    score = F.col("rmse") + F.lit(RANK_Q5_MAE_WEIGHT) * F.col("q5_mae") + F.lit(RANK_Q5_SIGNED_WEIGHT) * F.abs(F.col("q5_mean_signed_error"))
    return metrics.withColumn("selection_score", score).orderBy("selection_score", "rmse", "q5_mae", "candidate_id")


def candidate_metrics(scored: DataFrame, price_col: str = "price", pred_col: str = "predicted_price") -> DataFrame:
    """Validation metrics and upper-tail metrics per candidate."""
    m = regression_metrics(scored, price_col, pred_col, ["candidate_id"])
    t = upper_tail_metrics(scored, price_col, pred_col, ["candidate_id"])
    return m.join(t, "candidate_id")


def fit_many(jobs: list, parallelism: int = 8) -> list:
    """Submit independent fits together; each is still a distributed job."""
    if parallelism <= 1 or len(jobs) <= 1:
        return [j() for j in jobs]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda j: j(), jobs))


def fold_sets(table: DataFrame, sizes: dict) -> list[tuple[DataFrame, DataFrame]]:
    """(training rows, scored rows) per expanding fold, then the test period
    trained on every train and validation sale."""
    sets = []
    for i in range(sizes["s"]):
        start = sizes["warmup"] + i * sizes["t"]
        end = start + sizes["t"]
        sets.append((table.where(F.col("seq") < start), table.where((F.col("seq") >= start) & (F.col("seq") < end))))
    sets.append((table.where(F.col("split").isin("train", "validation")), table.where(F.col("split") == "test")))
    return sets


def out_of_fold_values(table: DataFrame, sizes: dict, feature_columns: list[str], family: str, params: dict,
                       parallelism: int = 8, max_categories: int | None = None, seed: int = SEED) -> tuple[DataFrame, list]:
    """fair_value_hat for every scored row (null in the warm-up) and the fits;
    the last fit is the model trained on all train and validation sales."""
    sets = fold_sets(table, sizes)
    fits = fit_many([lambda tr=tr: fit_valuation(tr, feature_columns, family, params, seed=seed,
                                                 max_categories=max_categories) for tr, _ in sets], parallelism)
    preds = [f.predict(score).select("sale_key", F.col("predicted_price").alias("fair_value_hat"))
             for f, (_, score) in zip(fits, sets)]
    values = preds[0]
    for p in preds[1:]:
        values = values.unionByName(p)
    out = table.select("sale_key", "seq", "split", "fold").join(values, "sale_key", "left")
    return out, fits

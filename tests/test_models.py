"""Model invariants: fold predictions never depend on later prices; quality
beats the mean; explanations add up; a stored model scores the same."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import features, valuation
from pricelens.plans.prepare import prepare_sales

# A light boosted configuration: these tests check laws that hold for any
# configuration, not the accuracy of the production grid.
LIGHT = {"target_strategy": "log1p", "high_price_weight": 1.2, "n_trees": 8, "learning_rate": 0.3, "max_depth": 4,
         "min_child_weight": 2, "row_share": 1.0, "column_share": 1.0}


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    return prepare_sales(spark, small_dir)


def test_fold_values_ignore_later_prices(spark, prepared):
    feats = features.predictive_features()
    sizes = prepared.sizes
    table = prepared.table
    cut = sizes["warmup"] + 2 * sizes["t"]
    changed = table.withColumn("price", F.when(F.col("seq") >= cut, F.col("price") * 3.0 + 1000.0).otherwise(F.col("price")))
    a, _ = valuation.out_of_fold_values(table, sizes, feats, "boosted", LIGHT, max_categories=64)
    b, _ = valuation.out_of_fold_values(changed, sizes, feats, "boosted", LIGHT, max_categories=64)
    early = F.col("seq") < cut
    left = a.where(early).select("sale_key", F.col("fair_value_hat").alias("x"))
    right = b.where(early).select("sale_key", F.col("fair_value_hat").alias("y"))
    j = left.join(right, "sale_key")
    assert j.count() == left.count()
    assert j.where(~F.col("x").eqNullSafe(F.col("y"))).count() == 0
    warm = a.where(F.col("seq") < sizes["warmup"])
    assert warm.where(F.col("fair_value_hat").isNotNull()).count() == 0


def test_linear_model_is_least_squares(spark, prepared):
    from pyspark.ml.functions import vector_to_array
    feats = features.predictive_features()
    train = prepared.split_rows("train")
    fit = valuation.fit_valuation(train, feats, "linear", {})
    rows = fit.design.transform(train).select("sale_key", "price", vector_to_array("features").alias("x")).toPandas()
    X = np.column_stack([np.ones(len(rows)), np.vstack(rows["x"].to_numpy())])
    beta, *_ = np.linalg.lstsq(X, rows["price"].to_numpy(), rcond=None)
    exact = dict(zip(rows["sale_key"], X @ beta))
    got = {r["sale_key"]: r["predicted_price"] for r in fit.predict(train).select("sale_key", "predicted_price").collect()}
    scale = float(rows["price"].abs().mean())
    worst = max(abs(got[k] - v) for k, v in exact.items())
    assert worst <= 1e-3 * scale

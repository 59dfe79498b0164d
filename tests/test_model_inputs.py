"""Fitted preprocessing against values computed with pandas."""

import pytest
from pyspark.sql import functions as F

from pricelens.config import CATEGORICAL_FEATURES, SEGMENT_FEATURES
from pricelens.operators.preprocessing import fit_scaling
from pricelens.plans import model_jobs, sales_jobs
from pricelens.plans.prepare import prepare_sales


@pytest.fixture(scope="module")
def train(spark, small_dir):
    return prepare_sales(spark, small_dir).split_rows("train").toPandas()


def test_medians_leave_out_the_price(spark, small_dir, train):
    got = {r["column_name"]: r["median"] for r in model_jobs.impute_median(spark, small_dir).collect()}
    assert len(got) == 17 and "price" not in got
    for column, median in got.items():
        assert median == pytest.approx(train[column].astype(float).median())


def test_modes_scales_and_indicators(spark, small_dir, train):
    for r in model_jobs.impute_mode(spark, small_dir).collect():
        counts = train[r["column_name"]].value_counts()
        assert (r["mode"], r["count"]) == (min(counts[counts == counts.max()].index), counts.max())
    for r in model_jobs.standardize(spark, small_dir).collect():
        filled = train[r["column_name"]].astype(float)
        filled = filled.fillna(filled.median())
        assert (r["mean"], r["sd"]) == (pytest.approx(filled.mean()), pytest.approx(filled.std(ddof=0)))
    assert len(SEGMENT_FEATURES) == model_jobs.standardize(spark, small_dir).count()
    names = {(r["column_name"], r["category"]) for r in model_jobs.one_hot(spark, small_dir).collect()}
    assert names == {(c, v) for c in CATEGORICAL_FEATURES for v in train[c].dropna().unique()}


def test_every_sale_with_a_past_has_a_feature_vector(spark, small_dir):
    rows = model_jobs.design_matrix(spark, small_dir)
    sizes = prepare_sales(spark, small_dir).sizes
    table = prepare_sales(spark, small_dir).table.where(F.col("seq") >= sizes["warmup"])
    want = {r["sale_key"]: r["fold"] for r in table.select("sale_key", "fold").collect()}
    found = rows.select("sale_key", "fold").collect()
    assert len(found) == len(want) and {r["sale_key"]: r["fold"] for r in found} == want


def test_contract_check_stops_without_a_column(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/house_sales.parquet").drop("grade").limit(5).write.parquet(f"{tmp_path}/house_sales.parquet")
    with pytest.raises(ValueError, match="grade"):
        sales_jobs.contract_check(spark, str(tmp_path))
    assert sales_jobs.contract_check(spark, small_dir).where("present").count() == 21


def test_a_column_with_one_value_has_no_deviation(spark):
    """Summed over tasks, the deviation of these equal values comes out as about 1e-13."""
    rows = spark.range(0, 10_007, 1, 7).select((F.lit(2014.3) + F.col("id") * 0).alias("year"))
    assert fit_scaling(rows, ["year"], {"year": 2014.3}) == {"year": (2014.3, 0.0, 1.0)}

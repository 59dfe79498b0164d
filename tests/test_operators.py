"""Hand-computed cases for decoding, thresholds, ranks and intervals."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators.audit import contract_check, require_columns
from pricelens.sources.tables import read_delivered_sales
from pricelens.config import VIEW_LABELS, CONDITION_LABELS, WATERFRONT_LABELS
from pricelens.functions.parsing import decode_label, extract_grade, parse_decimal, parse_integer, parse_sale_date
from pricelens.functions import ranking
from pricelens.functions.ranking import conformal_rank, count_values, equal_count_band, exact_quantiles, order_index, order_statistics
from pricelens.operators import cleaning, conformal, ledger
from pricelens.operators.bands import prediction_band, rank_bands
from pricelens.operators.splits import fold_plan, split_sizes


def test_decode_ordinals(spark):
    df = spark.createDataFrame([(" yes ", "very good", "3"), ("NO", "Very  Good", "lake"), (None, "\tAverage", None)],
                               "w string, c string, v string")
    rows = df.select(decode_label("w", WATERFRONT_LABELS).alias("w"), decode_label("c", CONDITION_LABELS).alias("c"),
                     decode_label("v", VIEW_LABELS).alias("v")).collect()
    assert [tuple(r) for r in rows] == [(1.0, 5.0, 3.0), (0.0, None, None), (None, 3.0, None)]


def test_numbers_grades_and_dates(spark):
    df = spark.createDataFrame([("450000.0", "7 Average", "20140502T000000", " 1000786979"),
                                ("$450,000", "Average", "2014-05-02", "10007x"),
                                ("NaN", "?", "5/2/2014", None),
                                ("-1", "11", "2015-13-45", "-5"),
                                ("1e5", None, "00/00/0000", "12.0")], "p string, g string, d string, i string")
    rows = df.select(parse_decimal("p"), extract_grade("g"), parse_sale_date("d"), parse_integer("i")).collect()
    import datetime as dt
    day = dt.date(2014, 5, 2)
    assert [tuple(r) for r in rows] == [(450000.0, 7.0, day, 1000786979), (None, None, day, None), (None, None, day, None),
                                        (-1.0, 11.0, None, -5), (None, None, None, None)]


def test_iqr_fences_example(spark):
    df = spark.createDataFrame([(float(x), float(x)) for x in (1, 2, 3, 4, 100)], "price double, sqft_living double")
    f = cleaning.iqr_fences(df)
    assert f["price"] == (-1.0, 7.0)
    flagged = cleaning.add_outlier_flags(df, f).where("is_outlier_price").collect()
    assert [r["price"] for r in flagged] == [100.0]


def test_duplicates_after_decoding_merge(spark):
    # Made-up raw lines for the test: two lines differ only as 'NO' and '0'.
    from pricelens.sources.tables import RAW_SALES_SCHEMA
    import datetime as dt
    base = ["1000000001", "2014-05-02", "500000", "3", "2", "1500", "5000", "1", "NO", "0", "3", "7", "1500", "0",
            "1990", "0", "98001", "47.5", "-122.2", "1500", "5000"]
    other = list(base)
    other[8] = "0"
    rows = [(1, 1, dt.datetime(2014, 5, 3), *base), (2, 1, dt.datetime(2014, 5, 4), *other)]
    raw = spark.createDataFrame(rows, RAW_SALES_SCHEMA)
    from pricelens.operators.audit import duplicate_count
    assert duplicate_count(raw).first()["duplicate_rows"] == 0
    sales = cleaning.dedupe_sales(cleaning.decode_lines(raw)).collect()
    assert len(sales) == 1 and sales[0]["sale_key"] == 1 and sales[0]["n_lines"] == 2


def test_order_index_is_total_and_partition_free(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, k int")
    expected = [r[2] for r in sorted(rows, key=lambda r: (r[0], r[1], r[2]))]
    for parts in (1, 3, 8):
        got = order_index(df.repartition(parts), ["a", "b", "k"], num_partitions=parts).orderBy("seq").collect()
        assert [r["k"] for r in got] == expected
        assert [r["seq"] for r in got] == list(range(500))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=301)
    groups = rng.integers(0, 4, size=301)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)] + [(None, 1.0), (2, None)], "g int, v double")
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "v", [0.25, 0.5, 0.8], ["g"]).collect()}
    for g in range(4):
        x = vals[groups == g]
        for p in (0.25, 0.5, 0.8):
            assert got[(g, p)] == pytest.approx(float(np.quantile(x, p)), rel=1e-12)
    assert got[(None, 0.5)] == 1.0


def test_conformal_order_statistic(spark):
    for n, expected in ((4, 4.0), (100, 92.0)):
        df = spark.createDataFrame([(float(i),) for i in range(1, n + 1)], "r double")
        got = order_statistics(df, "r", lambda c: conformal_rank(c, 0.1)).first()
        assert got["value"] == expected


def test_contract_check_reads_the_real_columns(spark, small_dir):
    raw = read_delivered_sales(spark, small_dir)
    changed = raw.drop("grade").withColumnRenamed("price", " PRICE ").withColumn("agent", F.lit(1))
    got = {r["column_name"]: r for r in contract_check(changed).collect()}
    assert not got["grade"]["present"] and got["grade"]["data_type"] is None
    assert got["price"]["present"] and got["id"]["column_count"] == len(raw.columns)
    with pytest.raises(ValueError, match="grade"):
        require_columns(changed)


def test_rank_bands_spark_formula(spark):
    df = spark.createDataFrame([(float(i % 13), i) for i in range(101)], "price double, seq long")
    got = rank_bands(df, "price", ["seq"]).collect()
    ranked = sorted(((r["price"], r["seq"]) for r in got))
    band = {r["seq"]: r["price_band"] for r in got}
    n = 101
    for r, (_, s) in enumerate(ranked):
        assert band[s] == f"Q{max(1, math.ceil(r * 5 / (n - 1)))}"


def test_prediction_bands_right_closed(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (21.0,), (None,)], "f double")
    got = [r[0] for r in df.select(prediction_band("f", [10.0, 20.0])).collect()]
    assert got == ["Q1", "Q2", "Q3", None]
    assert [r[0] for r in df.select(prediction_band("f", [])).collect()] == ["Q1"] * 4


def test_split_and_folds():
    assert split_sizes(21597) == (15117, 3239, 3241)
    plan = fold_plan(15117 + 3239)
    assert plan["warmup"] == 3061
    with pytest.raises(ValueError):
        split_sizes(100, 0.5, 0.3, 0.3)


def test_anomaly_rules_on_case(spark):
    # Observed 7,700,000 against fair 4,452,040.5 and q_hat 317,940.25 (g 140,076.25, full support).
    df = spark.createDataFrame([(7700000.0, 4452040.5, 317940.25, 300, 200), (500000.0, None, 150000.0, 300, 200),
                                (500000.0, 450000.0, 50000.0, 300, 200)],
                               "price double, fair_value_hat double, q_hat double, band_support_n long, segment_support_n long")
    df = df.withColumns({"lower_bound": F.col("fair_value_hat") - F.col("q_hat"), "upper_bound": F.col("fair_value_hat") + F.col("q_hat")})
    df = df.withColumn("interval_width", F.col("upper_bound") - F.col("lower_bound"))
    rows = ledger.enrich_anomalies(df, 140076.25).collect()
    over, none, edge = rows
    assert over["anomaly_flag"] == "potentially_over_valued"
    assert round(over["anomaly_score"], 4) == 5.1078
    assert over["slice_risk_level"] == "high" and over["evidence_strength"] == "strong"
    assert "2,930,019" in over["why_flagged"]
    assert none["anomaly_flag"] == "insufficient_history" and none["evidence_strength"] == "insufficient_history"
    assert none["slice_risk_level"] == "high"
    assert edge["anomaly_flag"] == "within_expected_range"  # price exactly on the upper bound


def _brute_shap(tree, x, n_features):
    """Shapley values of the cover-weighted conditional expectation, by subsets."""
    def expect(node, S):
        if tree["left"][node] < 0:
            return tree["value"][node]
        f = tree["feat"][node]
        l, r = tree["left"][node], tree["right"][node]
        if f in S:
            return expect(l if x[f] <= tree["thr"][node] else r, S)
        c = tree["cover"]
        return (c[l] * expect(l, S) + c[r] * expect(r, S)) / c[node]
    phi = np.zeros(n_features)
    feats = list(range(n_features))
    for i in feats:
        others = [f for f in feats if f != i]
        for k in range(len(others) + 1):
            for S in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                phi[i] += w * (expect(tree["root"], set(S) | {i}) - expect(tree["root"], set(S)))
    return phi


def test_latest_appraisal_picks_latest_then_larger_id(spark):
    import datetime as dt
    from pricelens.operators.appraisals import latest_appraisals
    d = dt.date
    # Made-up appraisals: a date tie broken by id, negative and extreme ids,
    # a date before 1970, repeated copies and null values.
    rows = [
        (1, 7, 2015, 100.0, 200.0, d(2015, 3, 1)), (2, 7, 2015, 110.0, 200.0, d(2015, 3, 1)),
        (-9, 7, 2015, 999.0, 1.0, d(2015, 2, 1)), (3, 7, 2015, 100.0, 200.0, d(2014, 1, 1)),
        (-(2 ** 63), 8, 2016, None, 5.0, d(1960, 6, 30)), (2 ** 63 - 1, 8, 2016, 4.0, None, d(1960, 6, 30)),
        (-5, 9, 2014, 1.0, 1.0, d(1969, 12, 31)), (-4, 9, 2014, 1.0, 1.0, d(1969, 12, 31)),
        (11, 9, 2015, 1.0, 2.0, d(2016, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "appraisal_id bigint, property_id bigint, tax_year int, land_value double, "
                                     "improvement_value double, appraised_on date")
    got = {(r["property_id"], r["tax_year"]): r for r in latest_appraisals(df).collect()}
    for key in {(r[1], r[2]) for r in rows}:
        group = [r for r in rows if (r[1], r[2]) == key]
        best = max(group, key=lambda r: (r[5], r[0]))
        g = got[key]
        assert (g["appraisal_id"], g["land_value"], g["improvement_value"], g["appraised_on"]) == (best[0], best[3], best[4], best[5])
        assert g["n_rows"] == len(group) and g["n_versions"] == len({(r[3], r[4]) for r in group})
    assert len(got) == 4


def test_quantiles_when_most_values_are_equal(spark):
    rng = np.random.default_rng(3)
    values = np.where(rng.random(20_000) < 0.8, 7.0, rng.normal(7, 50, 20_000))
    groups = np.where(rng.random(20_000) < 0.7, "hot", None)
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, values)] + [("hot", None), ("empty", None)],
                               "g string, v double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.93, 1.0]
    got = {(r["g"], r["p"]): (r["quantile"], r["n"]) for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    assert set(got) == {(g, p) for g in ("hot", None) for p in probs}
    for (g, p), (quantile, n) in got.items():
        own = values[groups == g]
        assert n == len(own) and quantile == pytest.approx(np.quantile(own, p), rel=1e-12)
    whole = {r["p"]: r["quantile"] for r in exact_quantiles(df, "v", probs).collect()}
    assert whole == pytest.approx({p: np.quantile(values, p) for p in probs})
    sizes = [r["count"] for r in count_values(df, ["g"], "v", "counts").groupBy("_part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8


def test_bands_of_all_rows_move_no_rows(spark):
    # Made-up prices: many ties, a null, and ties that cross the bands' borders.
    df = spark.createDataFrame([(None if i == 50 else float(i % 3), 1000 - i) for i in range(101)], "price double, seq long")
    banded = rank_bands(df, "price", ["seq"])
    assert "Exchange" not in banded._jdf.queryExecution().executedPlan().toString()
    got = {(r["price"], r["seq"]): r["price_band"] for r in banded.collect()}
    ranked = sorted(k for k in got if k[0] is not None)
    assert [got[k] for k in ranked] == [f"Q{max(1, math.ceil(r * 3 / 99))}" for r in range(100)]
    assert [b for k, b in got.items() if k[0] is None] == [None]


def test_quantiles_order_only_values_near_the_position(spark, monkeypatch):
    """Values made up for the test span many magnitudes; all but a few are ruled out by counting."""
    rng = np.random.default_rng(11)
    values = np.concatenate([np.exp(rng.normal(10, 2, 9_000)), -np.exp(rng.normal(0, 3, 900)), [0.0, -0.0, 5e-324, np.inf, -np.inf]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    ordered, count = [], ranking.count_values
    monkeypatch.setattr(ranking, "count_values", lambda rows, *rest: ordered.append(rows.count()) or count(rows, *rest))
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, "v", [0.02, 0.5, 0.9]).collect()}
    assert got == pytest.approx({p: np.quantile(values, p) for p in (0.02, 0.5, 0.9)}, rel=1e-12)
    assert len(ordered) == 1 and ordered[0] < len(values) / 10

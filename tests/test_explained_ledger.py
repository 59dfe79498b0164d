"""Sentences and comparison sales beside each ledger row, on made-up sales."""

from pricelens.operators.ledger import explained_ledger


def test_each_flag_is_explained(spark):
    ledger = spark.createDataFrame([
        (1, "potentially_over_valued", "low", 212_345.5, 100_000.0, 200_000.0),
        (2, "potentially_under_valued", "high", 88_000.0, 100_000.0, 200_000.0),
        (3, "within_expected_range", "medium", 150_000.0, 100_000.0, 200_000.0),
        (4, "insufficient_history", "high", 150_000.0, None, None),
    ], "sale_key long, anomaly_flag string, slice_risk_level string, observed_price double, lower_bound double, upper_bound double")
    near = spark.createDataFrame([(1, 10.0), (1, 40.0), (1, 20.0), (1, 30.0), (2, 7.0)], "sale_key long, comparable_price double")
    history = spark.createDataFrame([(1, 90_000.0), (2, None)], "sale_key long, previous_price double")
    got = {r["sale_key"]: r for r in explained_ledger(ledger, near, history).collect()}
    assert [got[k]["breach"] for k in (1, 2, 3, 4)] == [12_345.5, 12_000.0, 0.0, None]
    assert "12,346" in got[1]["why_flagged"] and "above" in got[1]["why_flagged"]
    assert "12,000" in got[2]["why_flagged"] and "below" in got[2]["why_flagged"]
    assert not any(c.isdigit() for k in (3, 4) for c in got[k]["why_flagged"])
    assert len({got[k]["confidence_note"] for k in got}) == 4
    assert [(got[k]["n_comparables"], got[k]["median_comparable_price"]) for k in (1, 2, 3)] == [(4, 25.0), (1, 7.0), (0, None)]
    assert [got[k]["previous_price"] for k in (1, 2, 4)] == [90_000.0, None, None]

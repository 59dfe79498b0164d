"""Ledger revisions, headline figures and comparables whose recorded place changes."""

import datetime as dt

import duckdb
from pricelens.plans import ledger_jobs, ledger_sql


def _ledger(tables, lines):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW house_sales AS SELECT * FROM '{tables}/house_sales.parquet' WHERE {lines}")
    for name in ("appraisals", "market_anchors"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    return con.execute(ledger_sql.PRICING_LEDGER_SQL).df().set_index("sale_key")


def test_revisions_compare_two_whole_ledgers(spark, small_dir):
    old = _ledger(small_dir, f"recorded_at < TIMESTAMP '{ledger_jobs.REVISION_CUTOFF}'")
    new = _ledger(small_dir, "true")
    want = {k: ("added", None, f) for k, f in new["anomaly_flag"].items() if k not in old.index}
    want |= {k: ("withdrawn", f, None) for k, f in old["anomaly_flag"].items() if k not in new.index}
    want |= {k: ("flag_changed", old["anomaly_flag"][k], f) for k, f in new["anomaly_flag"].items()
             if k in old.index and old["anomaly_flag"][k] != f}
    rows = ledger_jobs.ledger_revisions(spark, small_dir).collect()
    assert {r["sale_key"]: (r["change"], r["old_flag"], r["new_flag"]) for r in rows} == want
    assert len(rows) == len(want)
    changed = next(r for r in rows if r["change"] == "flag_changed" and r["old_lower_bound"] is not None)
    assert abs(changed["old_lower_bound"] - old["lower_bound"][changed["sale_key"]]) < 1e-6


def test_calibration_summary_survives_its_record(spark, small_dir):
    """The nested record read back agrees with the calibration's own tables."""
    got = ledger_jobs.calibration_summary(spark, small_dir).first()
    edges = ledger_jobs.band_edges(spark, small_dir).first()["edges"]
    quality = ledger_jobs.interval_quality(spark, small_dir).first()
    assert (got["method"], got["alpha"], got["edges"]) == ("local_conformal", 0.1, edges)
    assert got["g"] == ledger_jobs.conformal_quantile(spark, small_dir).first()["g"]
    assert (got["empirical_coverage"], got["average_interval_width"]) == (
        quality["empirical_coverage"], quality["average_interval_width"])


def test_ledger_sorts_only_the_columns_it_reads(spark, small_dir):
    from pricelens.plans import prepare
    prepared = prepare.prepare_sales(spark, small_dir, "2015-06-01 00:00:00")
    values = prepare.with_appraisal_values(prepared, spark)
    assert "ordered" not in prepared.extras
    whole = prepared.ordered.select("sale_key", "seq", "split")
    assert whole.exceptAll(values.select("sale_key", "seq", "split")).isEmpty() and values.count() == whole.count()

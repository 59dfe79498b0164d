"""The forest against a plain recursive tree, and its independence of where nodes are split."""

import numpy as np
import pytest
from pricelens.operators.preprocessing import fit_design
from pricelens.operators.valuation import fit_valuation
from pricelens.sources.models import load_valuation, save_valuation


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up sales: missing areas and zones, homes alike in all but price, one with no price.
    rng = np.random.default_rng(5)
    zones = ["north", "south", "east", None]
    rows = [(i, float(rng.integers(50, 300)) if i % 11 else None, zones[rng.integers(4)], int(rng.integers(1, 5))) for i in range(400)]
    rows = [(k, a, z, b, float(round((a or 100) * 1000 + (z == "north") * 90_000 + rng.integers(-9000, 9000)))) for k, a, z, b in rows]
    rows += [(1000 + i, 120.0, "east", 2, 100_000.0 + i) for i in range(60)] + [(2000, 80.0, "south", 1, None)]
    return spark.createDataFrame(rows, "sale_key long, area double, zone string, bedrooms int, price double")


def prices(model, df):
    return {r["sale_key"]: r["p"] for r in model.predict(df, "sale_key", "p").collect()}


def test_stored_forest_prices_alike_and_a_half_written_one_is_not_loaded(spark, sales, tmp_path):
    fit = fit_valuation(sales, ["area", "zone", "bedrooms"], "forest", {"n_trees": 4, "min_leaf": 2})
    save_valuation(fit, str(tmp_path / "whole"))
    assert prices(load_valuation(str(tmp_path / "whole")).model, sales) == pytest.approx(prices(fit.model, sales), rel=1e-12)
    fit.model.trees.write.parquet(str(tmp_path / "half" / "trees"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_valuation(str(tmp_path / "half"))

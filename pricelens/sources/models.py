"""Model store: a fitted valuation model with its preprocessing and settings.

A forest is stored as tables of its trees, a boosted model by MLlib's own
writer.  The fitted preprocessing statistics and the settings are JSON and
written last: a folder without them holds no finished model and is not loaded.
A model never replaces another one; storing it in a folder in use is an error.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel
from pyspark.sql import SparkSession

from pricelens.operators.forest import Forest
from pricelens.operators.preprocessing import Design
from pricelens.operators.valuation import FittedValuation

_MODEL_TYPES = {"boosted": GBTRegressionModel, "linear": LinearRegressionModel}


def save_valuation(fitted: FittedValuation, path: str) -> None:
    from pricelens.operators.least_squares import LeastSquaresModel
    exact, forest = isinstance(fitted.model, LeastSquaresModel), None
    if isinstance(fitted.model, Forest):
        m = fitted.model
        m.trees.write.parquet(f"{path}/trees")
        if m.splits is not None:
            m.splits.write.parquet(f"{path}/splits")
        forest = {"cuts": [c.tolist() for c in m.cuts], "n_trees": m.n_trees, "task_rows": m.task_rows,
                  "has_splits": m.splits is not None}
    elif not exact:
        fitted.model.write().save(f"{path}/regressor")
    d = fitted.design
    meta = {"family": fitted.family, "strategy": fitted.strategy, "params": fitted.params,
            "least_squares": fitted.model.to_dict() if exact else None, "forest": forest,
            "design": {"numeric": d.numeric, "categorical": d.categorical, "medians": d.medians, "modes": d.modes,
                       "categories": d.categories, "scaling": {k: list(v) for k, v in d.scaling.items()},
                       "output_col": d.output_col}}
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/settings")


def load_valuation(path: str) -> FittedValuation:
    spark = SparkSession.getActiveSession()
    meta = json.loads(spark.read.text(f"{path}/settings").first()[0])
    d = meta["design"]
    design = Design(numeric=d["numeric"], categorical=d["categorical"], medians=d["medians"], modes=d["modes"],
                    categories=d["categories"], scaling={k: tuple(v) for k, v in d["scaling"].items()},
                    output_col=d["output_col"])
    if meta.get("least_squares"):
        from pricelens.operators.least_squares import LeastSquaresModel
        model = LeastSquaresModel.from_dict(meta["least_squares"])
    elif meta.get("forest"):
        f = meta["forest"]
        splits = spark.read.parquet(f"{path}/splits") if f["has_splits"] else None
        model = Forest(design, [np.array(c) for c in f["cuts"]], spark.read.parquet(f"{path}/trees"), splits,
                       f["n_trees"], f["task_rows"])
    else:
        model = _MODEL_TYPES[meta["family"]].load(f"{path}/regressor")
    return FittedValuation(family=meta["family"], design=design, model=model, strategy=meta["strategy"], params=meta["params"])


def save_segmentation(seg, path: str) -> None:
    """Persist a fitted segmentation: scaling statistics, centres, cluster
    renumbering, training sizes and the kept-size threshold, as JSON."""
    meta = {"k": seg.k, "keep": seg.keep,
            "scaler": {"columns": seg.scaler.columns, "medians": seg.scaler.medians,
                       "scaling": {c: list(v) for c, v in seg.scaler.scaling.items()}},
            "centers": [list(map(float, c)) for c in seg.model.clusterCenters()],
            "training_cost": float(getattr(seg.model, "training_cost", 0.0)),
            "features_col": getattr(seg.model, "features_col", "seg_features"),
            "mapping": {str(k): int(v) for k, v in seg.mapping.items()},
            "sizes": {str(k): int(v) for k, v in seg.sizes.items() if k is not None}}
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/settings")


def load_segmentation(path: str):
    """Reload a segmentation written by ``save_segmentation``."""
    from pricelens.operators.kmeans import CentroidModel
    from pricelens.operators.segmentation import Scaler, Segmentation
    spark = SparkSession.getActiveSession()
    meta = json.loads(spark.read.text(f"{path}/settings").first()[0])
    sc = meta["scaler"]
    scaler = Scaler(columns=sc["columns"], medians=sc["medians"], scaling={c: tuple(v) for c, v in sc["scaling"].items()})
    model = CentroidModel(centers=np.asarray(meta["centers"], dtype=float), training_cost=meta["training_cost"],
                          features_col=meta["features_col"])
    return Segmentation(scaler=scaler, model=model, mapping={int(k): v for k, v in meta["mapping"].items()}, k=meta["k"],
                        sizes={int(k): v for k, v in meta["sizes"].items()}, keep=meta["keep"], grid=[])

"""Preprocessing fitted on training rows only: medians, modes, scaling and
one-hot indicators, assembled into one feature vector per sale.

Statistics are computed by distributed aggregates (exact interpolated
medians, population deviations, value counts); only these small fitted
values reach the driver, and they are applied back as literal expressions
and MLlib transformers, so scoring is a map-only pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.ranking import exact_quantiles


# Categories kept over all text features of one design.  Each becomes an
# indicator column and a driver-side label, so the count must stay bounded.
MAX_DESIGN_CATEGORIES = 50_000


def fit_medians(train: DataFrame, columns: list[str]) -> dict[str, float]:
    """Interpolated training median per column; all-null columns are left out."""
    if not columns:
        return {}
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_m")).select("_m.column_name", "_m.value")
    rows = exact_quantiles(long, "value", [0.5], group_cols=["column_name"], name="medians").collect()
    found = {r["column_name"]: r["quantile"] for r in rows if r["quantile"] is not None}
    return {c: float(found[c]) for c in columns if c in found}


def value_counts(train: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, count) of non-null training values, combined map-side."""
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_m")).select("_m.column_name", "_m.value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def fit_modes(counts: DataFrame) -> DataFrame:
    """Most frequent value per column, the smallest in binary order on a tie."""
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct("value", "count"), F.struct((-F.col("count")).alias("neg"), F.col("value"))).alias("_b"))
    return best.select("column_name", F.col("_b.value").alias("mode"), F.col("_b.count").cast("bigint").alias("count"))


def fit_scaling(train: DataFrame, columns: list[str], medians: dict[str, float]) -> dict[str, tuple]:
    """Population mean and deviation after median filling; scale 1 when sd is 0.

    A column with one value has no deviation.  Its sums may say otherwise by a
    rounding error, and dividing by that would blow up the first other value.
    """
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c))).alias(c) for c in columns]
    df = train.select(*filled)
    row = df.agg(*[f(c).alias(f"{name}_{c}") for c in columns
                   for name, f in (("m", F.avg), ("s", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    out = {}
    for c in columns:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        if sd is not None and row[f"low_{c}"] == row[f"high_{c}"]:
            mean, sd = row[f"low_{c}"], 0.0
        out[c] = (mean, sd, sd if sd not in (None, 0.0) else 1.0)
    return out


@dataclass
class Design:
    """Fitted preprocessing: the column routing and the statistics."""
    numeric: list[str]
    categorical: list[str]
    medians: dict
    modes: dict
    categories: dict              # column -> sorted training categories kept
    scaling: dict = field(default_factory=dict)
    output_col: str = "features"

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}_{v}" for v in self.categories[c]]
        return names

    def prepare(self, df: DataFrame) -> DataFrame:
        """Impute (and scale) numerics, fill categorical nulls with the modes."""
        cols = {}
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
            if c in self.scaling:
                mean, _, scale = self.scaling[c]
                x = (x - F.lit(mean)) / F.lit(scale)
            cols[f"_n_{c}"] = x
        for c in self.categorical:
            mode = self.modes.get(c)
            cols[f"_c_{c}"] = F.coalesce(F.col(c).cast("string"), F.lit(mode)) if mode is not None else F.col(c).cast("string")
        return df.withColumns(cols)

    def stages(self):
        """MLlib stages: an indexer per categorical (unseen values go to an extra
        index that the encoder drops, so they set no indicator), the encoder
        and the assembler."""
        stages = []
        for c in self.categorical:
            stages.append(StringIndexerModel.from_labels(self.categories[c], inputCol=f"_c_{c}", outputCol=f"_i_{c}",
                                                         handleInvalid="keep"))
        if self.categorical:
            stages.append(OneHotEncoder(inputCols=[f"_i_{c}" for c in self.categorical],
                                        outputCols=[f"_o_{c}" for c in self.categorical], dropLast=True,
                                        handleInvalid="error"))
        stages.append(VectorAssembler(inputCols=[f"_n_{c}" for c in self.numeric] + [f"_o_{c}" for c in self.categorical],
                                      outputCol=self.output_col, handleInvalid="keep"))
        return stages

    def indexed(self, df: DataFrame) -> DataFrame:
        """The prepared numerics (``_n_``) and category indices (``_i_``; an
        unseen value gets the index one past the kept categories)."""
        from pyspark.ml import Pipeline
        prepared = self.prepare(df)
        stages = [s for s in self.stages() if isinstance(s, StringIndexerModel)]
        if not stages:
            return prepared
        return Pipeline(stages=stages).fit(prepared.limit(0)).transform(prepared)

    def transform(self, df: DataFrame) -> DataFrame:
        from pyspark.ml import Pipeline
        prepared = self.prepare(df)
        model = Pipeline(stages=self.stages()).fit(prepared.limit(0))
        out = model.transform(prepared)
        return out.drop(*[c for c in out.columns if c.startswith(("_n_", "_c_", "_i_", "_o_"))])


def fit_design(train: DataFrame, feature_columns: list[str], scale_numeric: bool = False,
               max_categories: int | None = None, output_col: str = "features") -> Design:
    """Route listed features by type and fit their statistics on ``train``.

    ``max_categories`` keeps only the most frequent training categories of a
    column (ties by value); the others then set no indicator, like unseen ones.
    """
    types = dict(train.dtypes)
    present = [c for c in feature_columns if c in types]
    categorical = [c for c in present if types[c] == "string"]
    numeric_all = [c for c in present if c not in categorical]
    medians = fit_medians(train, numeric_all)
    numeric = [c for c in numeric_all if c in medians]
    modes, categories = {}, {}
    if categorical:
        counts = value_counts(train, categorical)
        modes = {r["column_name"]: r["mode"] for r in fit_modes(counts).collect()}
        filled = train.select(*[F.coalesce(F.col(c), F.lit(modes.get(c))).alias(c) for c in categorical])
        counts = value_counts(filled, categorical)
        kept = counts if max_categories is None else _top_categories(counts, max_categories)
        rows = kept.limit(MAX_DESIGN_CATEGORIES + 1).collect()
        if len(rows) > MAX_DESIGN_CATEGORIES:
            raise ValueError(f"more than {MAX_DESIGN_CATEGORIES} training categories; set max_categories")
        for c in categorical:
            categories[c] = sorted(r["value"] for r in rows if r["column_name"] == c)
        categorical = [c for c in categorical if categories[c]]
    scaling = fit_scaling(train, numeric, medians) if scale_numeric else {}
    return Design(numeric=numeric, categorical=categorical, medians=medians, modes=modes, categories=categories,
                  scaling=scaling, output_col=output_col)


def _top_categories(counts: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def one_hot_positions(design: Design) -> list[tuple]:
    """(column_name, category, feature_name, position) for every kept category."""
    return [(c, v, f"{c}_{v}", i) for c in design.categorical for i, v in enumerate(design.categories[c])]

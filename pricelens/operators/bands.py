"""Price bands: equal-count bands of observed price and edges of predicted price."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.config import N_BANDS
from pricelens.functions.ranking import equal_count_band, exact_quantile_row, group_ranks, join_null_safe, rows_at


def rank_bands(df: DataFrame, value_col: str = "price", tiebreak: Sequence[str] = ("seq",),
               group_cols: Sequence[str] = (), n_bands: int = N_BANDS, band_col: str = "price_band") -> DataFrame:
    """Equal-count bands Q1..Qq of ``value_col`` within each group.

    Rows are ranked by (value, tiebreak), so equal values may fall in
    different bands; q = min(n_bands, distinct values of the group).  Rows
    with a null value get a null band.
    """
    group_cols = list(group_cols)
    if not group_cols and len(tiebreak) == 1:
        cuts = _band_starts(df, value_col, tiebreak[0], n_bands)
        if cuts is not None:
            v, t = F.col(value_col), F.col(tiebreak[0])
            band = sum((F.when((v > F.lit(a)) | ((v == F.lit(a)) & (t >= F.lit(b))), 1).otherwise(0) for a, b in cuts), F.lit(1))
            return df.withColumn(band_col, F.when(v.isNotNull(), F.concat(F.lit("Q"), band.cast("string"))))
    present = df.where(F.col(value_col).isNotNull())
    ranked = group_ranks(present, group_cols, [value_col, *tiebreak], rank_col="_r", name="bands")
    if group_cols:
        distinct = present.groupBy(*group_cols).agg(F.count_distinct(value_col).alias("_q"))
        ranked = join_null_safe(ranked, distinct, group_cols)
    else:
        q = present.agg(F.count_distinct(value_col)).first()[0]
        ranked = ranked.withColumn("_q", F.lit(q))
    q = F.least(F.lit(n_bands), F.col("_q"))
    banded = ranked.withColumn(band_col, F.concat(F.lit("Q"), equal_count_band(F.col("_r"), F.col("_group_rows"), q).cast("string")))
    banded = banded.drop("_r", "_q", "_group_rows")
    missing = df.where(F.col(value_col).isNull()).withColumn(band_col, F.lit(None).cast("string"))
    return banded.unionByName(missing)


def _band_starts(df: DataFrame, value_col: str, tie_col: str, n_bands: int) -> list[tuple] | None:
    """(value, tie) of the first row of each band after Q1, so that banding moves no rows; None if a tie is null."""
    present = df.select(value_col, tie_col).where(F.col(value_col).isNotNull())
    n, ties, distinct = present.agg(F.count(F.lit(1)), F.count(tie_col), F.count_distinct(value_col)).first()
    if ties != n:
        return None
    q, starts = min(n_bands, distinct), []
    for band in range(1, q):
        # The first rank that ``equal_count_band`` puts above this band, with the same rounding.
        rank = band * (n - 1) // q
        while math.ceil(float(rank) * q / float(n - 1)) <= band:
            rank += 1
        starts.append(rank)
    return rows_at(present, value_col, tie_col, starts)


def band_edges(calibration: DataFrame, value_col: str = "fair_value_hat", n_bands: int = N_BANDS) -> tuple[list, int]:
    """Inner edges of predicted-value bands: distinct interpolated quantiles at
    0, 1/n_bands, ..., 1 without the two ends (empty if at most two distinct)."""
    probs = [i / n_bands for i in range(n_bands + 1)]
    q = exact_quantile_row(calibration.where(F.col(value_col).isNotNull()), value_col, probs, name="edges")
    values = [q[p] for p in probs if q[p] is not None]
    n = calibration.where(F.col(value_col).isNotNull()).count()
    distinct = sorted(set(values))
    edges = distinct[1:-1] if len(distinct) > 2 else []
    return edges, n


def prediction_band(value_col: str, edges: list[float]):
    """'Q' + (1 + edges strictly below the value): right-closed bins.
    Null stays null, except that with no edges every row is Q1."""
    if not edges:
        return F.lit("Q1")
    arr = F.array(*[F.lit(float(e)) for e in edges])
    below = F.size(F.filter(arr, lambda e: e < F.col(value_col)))
    return F.when(F.col(value_col).isNotNull(), F.concat(F.lit("Q"), (below + 1).cast("string")))

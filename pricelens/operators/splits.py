"""Time order, chronological split and expanding-window folds.

Sales are numbered 0..n-1 by (sale_date, property_id, sale_key) with the
distributed ordinal; the split and fold of a sale are then plain arithmetic
on that number, so no later step sorts the table again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.config import N_SPLITS, TEST_FRACTION, TRAIN_FRACTION, VALIDATION_FRACTION
from pricelens.functions.ranking import order_index

TIME_ORDER = ["sale_date", "property_id", "sale_key"]


def add_time_order(df: DataFrame, order_cols=TIME_ORDER, name: str = "time_ordered") -> DataFrame:
    """Append ``seq``, the 0-based position in time order (written once)."""
    return order_index(df, order_cols, index_col="seq", name=name)


def split_sizes(n: int, train: float = TRAIN_FRACTION, validation: float = VALIDATION_FRACTION,
                test: float = TEST_FRACTION) -> tuple[int, int, int]:
    if round(train + validation + test, 5) != 1.0:
        raise ValueError("split fractions must sum to 1")
    n_train = int(math.floor(n * train))
    n_val = int(math.floor(n * validation))
    n_test = n - n_train - n_val
    if min(n_train, n_val, n_test) <= 0:
        raise ValueError(f"every split must be non-empty (sizes {n_train}, {n_val}, {n_test})")
    return n_train, n_val, n_test


def split_column(n_train: int, n_val: int, seq: str = "seq") -> Column:
    return (F.when(F.col(seq) < n_train, F.lit("train"))
            .when(F.col(seq) < n_train + n_val, F.lit("validation"))
            .otherwise(F.lit("test")))


def fold_plan(m: int, n_splits: int = N_SPLITS) -> dict:
    """Expanding-window folds over m rows: s folds of t rows after a warm-up."""
    s = max(2, min(n_splits, m - 1))
    t = m // (s + 1)
    if t <= 0:
        raise ValueError("too few rows for time folds")
    return {"m": m, "s": s, "t": t, "warmup": m - s * t}


def fold_columns(plan: dict, seq: str = "seq") -> dict[str, Column]:
    """``fold`` (null in the warm-up or past m) and ``train_rows``, the first
    position of the fold, i.e. the rows its model may train on."""
    start, t, m = plan["warmup"], plan["t"], plan["m"]
    in_folds = (F.col(seq) >= start) & (F.col(seq) < m)
    fold = F.when(in_folds, F.floor((F.col(seq) - start) / t).cast("int"))
    return {"fold": fold, "train_rows": F.when(in_folds, (fold * t + start).cast("bigint"))}


def time_split(ordered: DataFrame, n: int | None = None, **fractions) -> tuple[DataFrame, dict]:
    """Add ``split`` and ``fold``/``train_rows``; returns the table and sizes."""
    n = ordered.count() if n is None else n
    n_train, n_val, n_test = split_sizes(n, **fractions)
    plan = fold_plan(n_train + n_val)
    out = ordered.withColumn("split", split_column(n_train, n_val)).withColumns(fold_columns(plan))
    return out, {"n": n, "train": n_train, "validation": n_val, "test": n_test, **plan}


def split_summary(split_df: DataFrame) -> DataFrame:
    order = F.when(F.col("split") == "train", 0).when(F.col("split") == "validation", 1).otherwise(2)
    return (split_df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.min("sale_date").alias("start_date"),
                                         F.max("sale_date").alias("end_date"))
            .orderBy(order).select("split", "rows", "start_date", "end_date"))


# Reference SQL fragment (DuckDB): time order and split over clean_sales.
TIME_SPLIT_CTE = """
ordered AS (
  SELECT *, row_number() OVER (ORDER BY sale_date, property_id, sale_key) - 1 AS seq, count(*) OVER () AS n_all
  FROM features
),
split_sales AS (
  SELECT *, CASE WHEN seq < floor(n_all * CAST(0.7 AS DOUBLE)) THEN 'train'
                 WHEN seq < floor(n_all * CAST(0.7 AS DOUBLE)) + floor(n_all * CAST(0.15 AS DOUBLE)) THEN 'validation'
                 ELSE 'test' END AS split
  FROM ordered
)"""

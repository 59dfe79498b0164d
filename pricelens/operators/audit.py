"""Data-quality audit of raw sale lines, before any cleaning.

Every measure is one aggregate pass over the raw text: null counts, range
and label violations are conditional counts computed together, and the
duplicate count is a grouped count that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.config import (
    LABEL_CHECKS, NEGATIVE_CHECKS, NON_POSITIVE_CHECKS, ORDINAL_LABELS, SALE_COLUMNS,
)
from pricelens.functions.parsing import extract_grade, is_label_invalid, parse_decimal


def normalize_headers(df: DataFrame) -> DataFrame:
    """Column names trimmed and lower-cased."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def contract_check(raw: DataFrame, required=SALE_COLUMNS) -> DataFrame:
    """One row per required column: present, data_type, row and column counts."""
    spark = raw.sparkSession
    names = {c.strip().lower(): t for c, t in raw.dtypes}
    n_rows = raw.count()
    rows = [(c, c in names, names.get(c), n_rows, len(raw.columns)) for c in required]
    return spark.createDataFrame(rows, "column_name string, present boolean, data_type string, row_count bigint, column_count bigint")


def require_columns(raw: DataFrame, required=SALE_COLUMNS) -> None:
    """Stop the run when a required column is absent."""
    names = {c.strip().lower() for c in raw.columns}
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"raw extract lacks required columns: {missing}")


def duplicate_count(raw: DataFrame, columns=SALE_COLUMNS) -> DataFrame:
    """distinct_rows and duplicate_rows over the sale columns, nulls equal."""
    groups = raw.groupBy(*columns).count()
    return groups.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                      (F.sum("count") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"))


def _null_count_exprs(columns):
    return [F.count_if(F.col(c).isNull()).alias(c) for c in columns]


def _range_exprs():
    out = []
    for c in NON_POSITIVE_CHECKS:
        out.append(F.count_if(parse_decimal(c) <= 0).alias(f"{c}_non_positive"))
    for c in NEGATIVE_CHECKS:
        out.append(F.count_if(parse_decimal(c) < 0).alias(f"{c}_negative"))
    return out


def _label_exprs():
    out = []
    for c in LABEL_CHECKS:
        if c == "grade":
            bad = F.col(c).isNotNull() & extract_grade(c).isNull()
        else:
            bad = is_label_invalid(c, ORDINAL_LABELS[c])
        out.append(F.count_if(bad).alias(f"{c}_invalid"))
    return out


def _long(one_row: DataFrame, section: str | None = None) -> DataFrame:
    cols = one_row.columns
    stacked = one_row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value")) for c in cols])).alias("_m"))
    out = stacked.select("_m.metric", "_m.value")
    return out.select(F.lit(section).alias("section"), "metric", "value") if section else out


def null_counts(raw: DataFrame, columns=SALE_COLUMNS) -> DataFrame:
    return _long(raw.agg(*_null_count_exprs(columns)))


def missingness(raw: DataFrame, columns=SALE_COLUMNS) -> DataFrame:
    """column_name, null_count, missing_pct (half-even, 2 decimals), largest first."""
    one = raw.agg(F.count(F.lit(1)).alias("_rows"), *_null_count_exprs(columns))
    long = one.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c in columns])).alias("_m"))
    pct = F.when(F.col("_rows") > 0, F.bround(F.lit(100.0) * F.col("_m.null_count") / F.col("_rows"), 2))
    return (long.select("_m.column_name", "_m.null_count", pct.alias("missing_pct"))
            .orderBy(F.col("missing_pct").desc(), "column_name"))


def range_violations(raw: DataFrame) -> DataFrame:
    return _long(raw.agg(*_range_exprs()))


def label_violations(raw: DataFrame) -> DataFrame:
    return _long(raw.agg(*_label_exprs()))


def raw_quality_report(raw: DataFrame, columns=SALE_COLUMNS) -> DataFrame:
    """section, metric, value: overview, missing and invalid sections."""
    require_columns(raw, columns)
    one = raw.agg(F.count(F.lit(1)).alias("row_count"), *_null_count_exprs(columns), *_range_exprs(), *_label_exprs())
    overview = _long(one.select(
        F.col("row_count"), F.lit(len(columns)).alias("column_count")), "overview").unionByName(
        _long(duplicate_count(raw, columns).select("duplicate_rows"), "overview")).unionByName(
        _long(one.select(F.lit(0).alias("missing_required_columns")), "overview"))
    missing = _long(one.select(*columns), "missing")
    invalid_cols = [f"{c}_non_positive" for c in NON_POSITIVE_CHECKS] + [f"{c}_negative" for c in NEGATIVE_CHECKS] + \
                   [f"{c}_invalid" for c in LABEL_CHECKS]
    invalid = _long(one.select(*invalid_cols), "invalid")
    return overview.unionByName(missing).unionByName(invalid)


# Reference SQL (DuckDB) over a view named house_sales.
def _t(c):
    return f"regexp_replace(\"{c}\", '^\\s+|\\s+$', '', 'g')"


def _dec(c):
    t = _t(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"


def _label_invalid_sql(c):
    if c == "grade":
        return f"\"{c}\" IS NOT NULL AND {_dec(c)} IS NULL AND regexp_extract({_t(c)}, '([0-9]+)', 1) = ''"
    labels = ", ".join(f"'{k}'" for k in ORDINAL_LABELS[c])
    return f"\"{c}\" IS NOT NULL AND {_dec(c)} IS NULL AND upper({_t(c)}) NOT IN ({labels})"


RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}_non_positive' AS metric, count(*) FILTER (WHERE {_dec(c)} <= 0) AS value FROM house_sales" for c in NON_POSITIVE_CHECKS]
    + [f"SELECT '{c}_negative' AS metric, count(*) FILTER (WHERE {_dec(c)} < 0) AS value FROM house_sales" for c in NEGATIVE_CHECKS])

LABEL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}_invalid' AS metric, count(*) FILTER (WHERE {_label_invalid_sql(c)}) AS value FROM house_sales"
    for c in LABEL_CHECKS)

MISSINGNESS_SQL = "SELECT column_name, null_count, round_even(100.0 * null_count / n, 2) AS missing_pct FROM (\n" + \
    "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS n FROM house_sales"
                         for c in SALE_COLUMNS) + "\n) ORDER BY missing_pct DESC, column_name"

_COLS = ", ".join(f'"{c}"' for c in SALE_COLUMNS)
DUPLICATE_COUNT_SQL = f"""
SELECT count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT {_COLS}, count(*) AS n FROM house_sales GROUP BY ALL)"""

RAW_QUALITY_REPORT_SQL = (
    "SELECT 'overview' AS section, 'row_count' AS metric, count(*) AS value FROM house_sales\n"
    f"UNION ALL SELECT 'overview', 'column_count', {len(SALE_COLUMNS)}\n"
    f"UNION ALL SELECT 'overview', 'duplicate_rows', (SELECT sum(n) - count(*) FROM (SELECT {_COLS}, count(*) AS n FROM house_sales GROUP BY ALL))\n"
    "UNION ALL SELECT 'overview', 'missing_required_columns', 0\n"
    + "\n".join(f"UNION ALL SELECT 'missing', '{c}', count(*) FILTER (WHERE \"{c}\" IS NULL) FROM house_sales" for c in SALE_COLUMNS)
    + "\nUNION ALL SELECT 'invalid' AS section, metric, value FROM (" + RANGE_VIOLATIONS_SQL + ")"
    + "\nUNION ALL SELECT 'invalid' AS section, metric, value FROM (" + LABEL_VIOLATIONS_SQL + ")")

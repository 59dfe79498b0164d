"""Decode, de-duplicate, validate and flag raw sale lines.

Raw lines arrive as text.  Each line is decoded to typed values; lines equal
in all 21 decoded values (nulls equal) are one sale, keyed by the smallest
line id.  Sales missing a critical value or with a non-positive price or
area are set aside with their reasons; kept sales are flagged 'suspect' when
price or living area falls outside Tukey fences computed over all
de-duplicated sales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.config import (
    DECODED_COLUMNS, IQR_MULTIPLIER, MEASURE_COLUMNS, ORDINAL_LABELS,
)
from pricelens.functions.parsing import (
    decode_label, extract_grade, parse_decimal, parse_integer, parse_sale_date, trim_all,
)
from pricelens.functions.ranking import exact_quantiles
from pricelens.runtime import materialize, spread


def decode_columns() -> dict[str, Column]:
    """Expressions for the 21 decoded sale values of a raw line."""
    out: dict[str, Column] = {
        "property_id": parse_integer("id"),
        "sale_date": parse_sale_date("date"),
    }
    for c in MEASURE_COLUMNS:
        out[c] = parse_decimal(c)
    for c, labels in ORDINAL_LABELS.items():
        out[c] = decode_label(c, labels)
    out["grade"] = extract_grade("grade")
    out["zipcode"] = trim_all("zipcode")
    return {c: out[c] for c in DECODED_COLUMNS}


def decode_lines(raw: DataFrame) -> DataFrame:
    """One row per raw line: its bookkeeping columns and 21 decoded values.

    The measures share one expression over an array, which keeps the generated code short.
    """
    exprs = decode_columns()
    measures = F.transform(F.array(*MEASURE_COLUMNS), parse_decimal).alias("_measures")
    others = [e.alias(c) for c, e in exprs.items() if c not in MEASURE_COLUMNS]
    value = {c: F.get("_measures", F.lit(i)).alias(c) for i, c in enumerate(MEASURE_COLUMNS)}
    return raw.select("line_id", "file_id", "recorded_at", *others, measures).select(
        "line_id", "file_id", "recorded_at", *[value.get(c, F.col(c)) for c in DECODED_COLUMNS])


def missing_critical(c=F.col) -> Column:
    return (c("property_id").isNull() | c("sale_date").isNull() | c("price").isNull()
            | c("sqft_living").isNull() | c("lat").isNull() | c("long").isNull())


def invalid_price(c=F.col) -> Column:
    return c("price").isNull() | (c("price") <= 0)


def invalid_area(c=F.col) -> Column:
    return c("sqft_living").isNull() | (c("sqft_living") <= 0)


def invalid_geo(c=F.col) -> Column:
    return c("lat").isNull() | c("long").isNull()


def invalid_record(c=F.col) -> Column:
    return missing_critical(c) | invalid_price(c) | invalid_area(c) | invalid_geo(c)


def dedupe_sales(decoded: DataFrame) -> DataFrame:
    """Collapse lines equal in every decoded value into one sale.

    Only fixed-width aggregates are used, so the hash aggregation combines
    map-side: a sale delivered many times sends one partial row per
    partition through the shuffle.
    """
    return decoded.groupBy(*DECODED_COLUMNS).agg(
        F.min("line_id").alias("sale_key"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def invalid_line_ids(decoded: DataFrame) -> DataFrame:
    """sale_key and the ascending line ids of every sale cleaning drops.

    Validity depends only on decoded values, so the lines of dropped sales
    are filtered first and just those few are grouped.
    """
    return (decoded.where(invalid_record()).groupBy(*DECODED_COLUMNS)
            .agg(F.min("line_id").alias("sale_key"), F.sort_array(F.collect_list("line_id")).alias("raw_line_ids"))
            .select("sale_key", "raw_line_ids"))


def add_invalid_flags(sales: DataFrame) -> DataFrame:
    return sales.withColumns({
        "is_missing_critical": missing_critical(),
        "is_invalid_price": invalid_price(),
        "is_invalid_area": invalid_area(),
        "is_invalid_geo": invalid_geo(),
        "is_invalid_record": invalid_record(),
    })


def iqr_fences(sales: DataFrame, columns=("price", "sqft_living"), k: float = IQR_MULTIPLIER) -> dict[str, tuple]:
    """Tukey fences per column over all rows, nulls ignored: {col: (lo, hi)}.

    Quartiles are exact and linearly interpolated; all columns share one
    range-partitioned pass over a long (column, value) projection.
    """
    long = sales.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_m")).select("_m.column_name", "_m.value")
    rows = exact_quantiles(long, "value", [0.25, 0.75], group_cols=["column_name"], name="fences").collect()
    q = {(r["column_name"], float(r["p"])): r["quantile"] for r in rows}
    fences = {}
    for c in columns:
        q1, q3 = q.get((c, 0.25)), q.get((c, 0.75))
        if q1 is None or q3 is None:
            fences[c] = (None, None)
        else:
            iqr = q3 - q1
            fences[c] = (q1 - k * iqr, q3 + k * iqr)
    return fences


def outside(c: str, fence: tuple) -> Column:
    lo, hi = fence
    if lo is None:
        return F.lit(False)
    return F.coalesce((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), F.lit(False))


def add_outlier_flags(sales: DataFrame, fences: dict[str, tuple]) -> DataFrame:
    return sales.withColumns({
        "is_outlier_price": outside("price", fences["price"]),
        "is_outlier_area": outside("sqft_living", fences["sqft_living"]),
    }).withColumn("is_suspect_record", F.col("is_outlier_price") | F.col("is_outlier_area"))


CLEAN_COLUMNS = ["sale_key"] + DECODED_COLUMNS + ["data_quality_flag"]


@dataclass
class CleaningResult:
    raw: DataFrame
    sales: DataFrame          # de-duplicated sales, written once
    fences: dict
    clean: DataFrame          # kept sales in the clean-table layout
    rejected: DataFrame       # dropped sales with their reasons

    def summary(self) -> DataFrame:
        """rows_in, rows_after_deduplication, duplicates_removed,
        rows_dropped_invalid, rows_flagged_suspect, rows_out."""
        rows_in = self.raw.count()
        s = self.sales.agg(
            F.count(F.lit(1)).alias("rows_after_deduplication"),
            F.count_if(invalid_record()).alias("rows_dropped_invalid"),
            F.count_if(~invalid_record() & (outside("price", self.fences["price"])
                                            | outside("sqft_living", self.fences["sqft_living"]))).alias("rows_flagged_suspect"),
        )
        return s.select(
            F.lit(rows_in).cast("bigint").alias("rows_in"),
            F.col("rows_after_deduplication").cast("bigint"),
            (F.lit(rows_in) - F.col("rows_after_deduplication")).cast("bigint").alias("duplicates_removed"),
            F.col("rows_dropped_invalid").cast("bigint"),
            F.col("rows_flagged_suspect").cast("bigint"),
            (F.col("rows_after_deduplication") - F.col("rows_dropped_invalid")).cast("bigint").alias("rows_out"),
        )


def clean_sales(raw: DataFrame) -> CleaningResult:
    """Run decoding, de-duplication, validation and outlier flagging."""
    decoded = decode_lines(spread(raw))
    sales = materialize(dedupe_sales(decoded), "deduped_sales")
    fences = iqr_fences(sales)
    kept = sales.where(~invalid_record())
    suspect = outside("price", fences["price"]) | outside("sqft_living", fences["sqft_living"])
    clean = kept.select("sale_key", *DECODED_COLUMNS,
                        F.when(suspect, F.lit("suspect")).otherwise(F.lit("ok")).alias("data_quality_flag"))
    rejected = add_invalid_flags(sales.where(invalid_record())).select(
        "sale_key", "is_missing_critical", "is_invalid_price", "is_invalid_area", "is_invalid_geo"
    ).join(invalid_line_ids(decoded), "sale_key")
    return CleaningResult(raw=raw, sales=sales, fences=fences, clean=clean, rejected=rejected)


def invalid_flags(sales: DataFrame) -> DataFrame:
    """Per de-duplicated sale: the four reasons and whether any applies."""
    return add_invalid_flags(sales).select(
        "sale_key", "is_missing_critical", "is_invalid_price", "is_invalid_area", "is_invalid_geo", "is_invalid_record")


def iqr_outliers(sales: DataFrame, fences: dict | None = None) -> DataFrame:
    """Per de-duplicated sale: the four fences and which of them it breaches."""
    fences = fences or iqr_fences(sales)
    (plo, phi), (alo, ahi) = fences["price"], fences["sqft_living"]
    return add_outlier_flags(sales, fences).select(
        "sale_key",
        F.lit(plo).cast("double").alias("price_lo"), F.lit(phi).cast("double").alias("price_hi"),
        F.lit(alo).cast("double").alias("area_lo"), F.lit(ahi).cast("double").alias("area_hi"),
        "is_outlier_price", "is_outlier_area", "is_suspect_record")


def sale_lines(sales: DataFrame) -> DataFrame:
    """Per sale: its key, the number of lines merged and their arrival span."""
    return sales.select("sale_key", "n_lines", "first_recorded_at", "last_recorded_at")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the decoding and cleaning steps, over a view
# named house_sales.  Later SQL builds on these common table expressions.

def _sql_trim(c: str) -> str:
    return f"regexp_replace(\"{c}\", '^\\s+|\\s+$', '', 'g')"


def _sql_decimal(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"


def _sql_label(t: str, labels: dict) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {float(v)}" for k, v in labels.items())
    return f"COALESCE({_sql_decimal(t)}, CASE upper({t}) {cases} END)"


def _decoded_lines_sql() -> str:
    trims = ",\n    ".join(f"{_sql_trim(c)} AS \"{c}\"" for c in
                           ["id", "date", "waterfront", "view", "condition", "grade", "zipcode"] + MEASURE_COLUMNS)
    cols = {
        "property_id": "CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END",
        "sale_date": ("COALESCE("
                      "CASE WHEN regexp_full_match(date, '[0-9]{8}T[0-9]{6}') THEN CAST(try_strptime(substr(date, 1, 8), '%Y%m%d') AS DATE) END, "
                      "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END, "
                      "CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END)"),
    }
    for c in MEASURE_COLUMNS:
        cols[c] = _sql_decimal(f'"{c}"')
    for c, labels in ORDINAL_LABELS.items():
        cols[c] = _sql_label(f'"{c}"', labels)
    cols["grade"] = (f"COALESCE({_sql_decimal('grade')}, "
                     "TRY_CAST(NULLIF(regexp_extract(grade, '([0-9]+)', 1), '') AS DOUBLE))")
    cols["zipcode"] = "zipcode"
    select = ",\n  ".join(f"{cols[c]} AS \"{c}\"" for c in DECODED_COLUMNS)
    return (f"trimmed AS (\n  SELECT line_id, file_id, recorded_at,\n    {trims}\n  FROM house_sales\n),\n"
            f"decoded AS (\n  SELECT line_id, file_id, recorded_at,\n  {select}\n  FROM trimmed\n)")


_KEYS = ", ".join(f'"{c}"' for c in DECODED_COLUMNS)
_INVALID_SQL = ("(property_id IS NULL OR sale_date IS NULL OR price IS NULL OR sqft_living IS NULL "
                "OR lat IS NULL OR long IS NULL OR price <= 0 OR sqft_living <= 0)")

# Common table expressions: decoded lines, de-duplicated sales, fences and
# the clean table (columns as CLEAN_COLUMNS).
CLEAN_SALES_CTES = _decoded_lines_sql() + f""",
sales AS (
  SELECT {_KEYS}, min(line_id) AS sale_key, count(*) AS n_lines,
         min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
         list_sort(list(line_id)) AS raw_line_ids
  FROM decoded GROUP BY ALL
),
fences AS (
  SELECT quantile_cont(price, 0.25) - 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS price_lo,
         quantile_cont(price, 0.75) + 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS price_hi,
         quantile_cont(sqft_living, 0.25) - 1.5 * (quantile_cont(sqft_living, 0.75) - quantile_cont(sqft_living, 0.25)) AS area_lo,
         quantile_cont(sqft_living, 0.75) + 1.5 * (quantile_cont(sqft_living, 0.75) - quantile_cont(sqft_living, 0.25)) AS area_hi
  FROM sales
),
flagged AS (
  SELECT s.*, {_INVALID_SQL} AS is_invalid_record,
         COALESCE(s.price < f.price_lo OR s.price > f.price_hi, false) AS is_outlier_price,
         COALESCE(s.sqft_living < f.area_lo OR s.sqft_living > f.area_hi, false) AS is_outlier_area,
         f.price_lo, f.price_hi, f.area_lo, f.area_hi
  FROM sales s CROSS JOIN fences f
),
clean_sales AS (
  SELECT sale_key, {_KEYS},
         CASE WHEN is_outlier_price OR is_outlier_area THEN 'suspect' ELSE 'ok' END AS data_quality_flag
  FROM flagged WHERE NOT is_invalid_record
)"""

CLEAN_SALES_SQL = "WITH " + CLEAN_SALES_CTES + "\nSELECT * FROM clean_sales"

REJECTED_SALES_SQL = "WITH " + CLEAN_SALES_CTES + """
SELECT sale_key,
       (property_id IS NULL OR sale_date IS NULL OR price IS NULL OR sqft_living IS NULL OR lat IS NULL OR long IS NULL) AS is_missing_critical,
       (price IS NULL OR price <= 0) AS is_invalid_price,
       (sqft_living IS NULL OR sqft_living <= 0) AS is_invalid_area,
       (lat IS NULL OR long IS NULL) AS is_invalid_geo,
       raw_line_ids
FROM flagged WHERE is_invalid_record"""

CLEANING_SUMMARY_SQL = "WITH " + CLEAN_SALES_CTES + """
SELECT (SELECT count(*) FROM house_sales) AS rows_in,
       count(*) AS rows_after_deduplication,
       (SELECT count(*) FROM house_sales) - count(*) AS duplicates_removed,
       count(*) FILTER (WHERE is_invalid_record) AS rows_dropped_invalid,
       count(*) FILTER (WHERE NOT is_invalid_record AND (is_outlier_price OR is_outlier_area)) AS rows_flagged_suspect,
       count(*) FILTER (WHERE NOT is_invalid_record) AS rows_out
FROM flagged"""

DEDUPE_SALES_SQL = "WITH " + CLEAN_SALES_CTES + """
SELECT sale_key, n_lines, first_recorded_at, last_recorded_at FROM sales"""

INVALID_FLAGS_SQL = "WITH " + CLEAN_SALES_CTES + """
SELECT sale_key,
       (property_id IS NULL OR sale_date IS NULL OR price IS NULL OR sqft_living IS NULL OR lat IS NULL OR long IS NULL) AS is_missing_critical,
       (price IS NULL OR price <= 0) AS is_invalid_price,
       (sqft_living IS NULL OR sqft_living <= 0) AS is_invalid_area,
       (lat IS NULL OR long IS NULL) AS is_invalid_geo,
       is_invalid_record
FROM flagged"""

IQR_OUTLIERS_SQL = "WITH " + CLEAN_SALES_CTES + """
SELECT sale_key, price_lo, price_hi, area_lo, area_hi, is_outlier_price, is_outlier_area,
       is_outlier_price OR is_outlier_area AS is_suspect_record
FROM flagged"""

DECODE_ORDINALS_SQL = "WITH " + _decoded_lines_sql() + "\nSELECT line_id, waterfront, view, condition FROM decoded"
EXTRACT_GRADE_SQL = "WITH " + _decoded_lines_sql() + "\nSELECT line_id, grade FROM decoded"
PARSE_SALE_DATES_SQL = "WITH " + _decoded_lines_sql() + "\nSELECT line_id, sale_date FROM decoded"
COERCE_NUMBERS_SQL = "WITH " + _decoded_lines_sql() + """
SELECT line_id, property_id, price, sqft_living, sqft_basement, yr_renovated, lat, long, zipcode FROM decoded"""

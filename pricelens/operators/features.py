"""Row-wise derived features of clean sales: no shuffle is needed.

Calendar, age, area ratios, cyclic month, location grid cells, great-circle
distances to market anchors and interactions.  Ratios are null on a null or
zero divisor; clipping keeps nulls (``greatest`` would replace them).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.config import (
    BASE_FEATURES, CATEGORICAL_FEATURES, DEFAULT_ANCHORS, ENHANCED_FEATURES, LEAKAGE_COLUMNS,
)
from pricelens.functions.geo import clip_below_zero, haversine_km, round_half_even, safe_ratio, short_decimal_text

MAX_ANCHORS = 1000  # anchors become literal expressions; a larger table is refused


def anchor_feature_name(anchor_name: str) -> str:
    """``core_west`` names the column ``distance_to_west_core``: anchor names
    are ``<kind>_<side>`` and the feature reads side first."""
    parts = anchor_name.strip().lower().split("_")
    if len(parts) == 2:
        return f"distance_to_{parts[1]}_{parts[0]}"
    return f"distance_to_{'_'.join(parts)}"


def collect_anchors(anchors: DataFrame | None) -> list[dict]:
    """The anchor points as a short list, after checking the table is small."""
    if anchors is None:
        return [{"anchor_id": i + 1, "anchor_name": "_".join(reversed(k.split("_"))), "lat": v[0], "long": v[1]}
                for i, (k, v) in enumerate(DEFAULT_ANCHORS.items())]
    rows = anchors.select("anchor_id", "anchor_name", "lat", "long").limit(MAX_ANCHORS + 1).collect()
    if len(rows) > MAX_ANCHORS:
        raise ValueError(f"more than {MAX_ANCHORS} market anchors; join them as a table instead")
    return [r.asDict() for r in sorted(rows, key=lambda r: r["anchor_id"])]


def calendar_features(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    return df.withColumns({
        "sale_year": F.year(date_col), "sale_month": F.month(date_col), "sale_quarter": F.quarter(date_col),
    })


def age_columns(year: Column) -> dict[str, Column]:
    house_age = clip_below_zero(year.cast("double") - F.col("yr_built"))
    renovated = F.col("yr_renovated") > 0
    since = F.when(renovated, clip_below_zero(year.cast("double") - F.col("yr_renovated")))
    return {
        "house_age": house_age,
        "renovated_flag": F.when(renovated, F.lit(1)).otherwise(F.lit(0)),
        "years_since_renovation": since,
        "renovation_recency": F.when(renovated, since).otherwise(house_age),
    }


def area_columns() -> dict[str, Column]:
    total = F.coalesce(F.col("sqft_above"), F.lit(0.0)) + F.coalesce(F.col("sqft_basement"), F.lit(0.0))
    return {
        "total_sqft": total,
        "living_to_lot_ratio": safe_ratio(F.col("sqft_living"), F.col("sqft_lot")),
        "basement_share": safe_ratio(F.col("sqft_basement"), total),
        "bathrooms_per_bedroom": safe_ratio(F.col("bathrooms"), F.col("bedrooms")),
        "sqft_per_floor": safe_ratio(F.col("sqft_living"), F.col("floors")),
        "relative_living_area": safe_ratio(F.col("sqft_living"), F.col("sqft_living15")),
        "relative_lot_size": safe_ratio(F.col("sqft_lot"), F.col("sqft_lot15")),
    }


def cyclic_columns(month: Column) -> dict[str, Column]:
    angle = F.lit(2.0 * math.pi) * (month - 1).cast("double") / F.lit(12.0)
    return {"sale_month_sin": F.sin(angle), "sale_month_cos": F.cos(angle)}


def grid_columns() -> dict[str, Column]:
    lat2 = short_decimal_text(round_half_even(F.col("lat"), 2))
    long2 = short_decimal_text(round_half_even(F.col("long"), 2))
    return {
        "lat_bin": short_decimal_text(round_half_even(F.col("lat"), 1)),
        "long_bin": short_decimal_text(round_half_even(F.col("long"), 1)),
        "geo_cell": F.concat(lat2, F.lit("_"), long2),
        "build_decade": (F.floor(F.col("yr_built") / 10) * 10).cast("bigint").cast("string"),
    }


def distance_columns(anchors: list[dict]) -> dict[str, Column]:
    return {anchor_feature_name(a["anchor_name"]): haversine_km(F.col("lat"), F.col("long"), float(a["lat"]), float(a["long"]))
            for a in anchors}


def interaction_columns() -> dict[str, Column]:
    return {
        "grade_living_interaction": F.col("grade") * F.col("sqft_living"),
        "location_grade_interaction": F.col("grade") * F.col("lat"),
        "waterfront_view_score": F.coalesce(F.col("waterfront"), F.lit(0.0)) + F.coalesce(F.col("view"), F.lit(0.0)),
    }


def add_sale_features(clean: DataFrame, anchors: list[dict]) -> DataFrame:
    """All derived features appended to the clean-sale columns."""
    df = calendar_features(clean)
    df = df.withColumns(age_columns(F.col("sale_year")))
    df = df.withColumns(area_columns())
    df = df.withColumns(cyclic_columns(F.col("sale_month")))
    df = df.withColumns(grid_columns())
    df = df.withColumns(distance_columns(anchors))
    df = df.withColumns(interaction_columns())
    return df.withColumn("price_per_sqft", safe_ratio(F.col("price"), F.col("sqft_living")))


SALE_FEATURE_COLUMNS = [
    "sale_key", "sale_year", "sale_month", "sale_quarter", "house_age", "renovated_flag",
    "years_since_renovation", "total_sqft", "living_to_lot_ratio", "sale_month_sin", "sale_month_cos",
    "build_decade", "geo_cell", "distance_to_west_core", "distance_to_east_core",
    "grade_living_interaction", "price_per_sqft",
]


def anchor_distances(clean: DataFrame, anchors: list[dict]) -> DataFrame:
    """One row per sale and anchor with the great-circle distance in km."""
    points = F.array(*[F.struct(F.lit(int(a["anchor_id"])).cast("bigint").alias("anchor_id"),
                                F.lit(float(a["lat"])).alias("alat"), F.lit(float(a["long"])).alias("along"))
                       for a in anchors])
    return (clean.select("sale_key", "lat", "long", F.explode(points).alias("_a"))
            .select("sale_key", "_a.anchor_id",
                    haversine_km(F.col("lat"), F.col("long"), F.col("_a.alat"), F.col("_a.along")).alias("distance_km")))


def predictive_features(include_enhanced: bool = True, extra: list[str] | None = None) -> list[str]:
    cols = list(BASE_FEATURES) + (list(ENHANCED_FEATURES) if include_enhanced else []) + list(extra or [])
    assert_no_leakage(cols)
    return cols


def assert_no_leakage(feature_columns: list[str], target: str = "price") -> None:
    """Refuse the target and any column derived from it as a predictor."""
    banned = set(LEAKAGE_COLUMNS) | {target}
    found = sorted(set(feature_columns) & banned)
    if found:
        raise ValueError(f"target-derived columns cannot be predictors: {found}")


def feature_roles(df: DataFrame, feature_columns: list[str]) -> dict[str, list[str]]:
    """Split the listed features present in ``df`` into numeric and categorical."""
    present = [c for c in feature_columns if c in df.columns]
    types = dict(df.dtypes)
    categorical = [c for c in present if types[c] == "string" or c in CATEGORICAL_FEATURES and types[c] == "string"]
    numeric = [c for c in present if c not in categorical]
    return {"numeric": numeric, "categorical": categorical}


# Reference SQL fragment (DuckDB) deriving the feature columns from a
# clean_sales CTE; anchors are read from the market_anchors view.
SALE_FEATURES_CTE = """
anchors AS (
  SELECT max(CASE WHEN anchor_name = 'core_west' THEN lat END) AS wlat, max(CASE WHEN anchor_name = 'core_west' THEN long END) AS wlong,
         max(CASE WHEN anchor_name = 'core_east' THEN lat END) AS elat, max(CASE WHEN anchor_name = 'core_east' THEN long END) AS elong
  FROM market_anchors
),
features AS (
  SELECT c.*,
    year(sale_date) AS sale_year, month(sale_date) AS sale_month, quarter(sale_date) AS sale_quarter,
    CASE WHEN year(sale_date) - yr_built < 0 THEN 0.0 ELSE year(sale_date) - yr_built END AS house_age,
    CASE WHEN yr_renovated > 0 THEN 1 ELSE 0 END AS renovated_flag,
    CASE WHEN yr_renovated > 0 THEN CASE WHEN year(sale_date) - yr_renovated < 0 THEN 0.0 ELSE year(sale_date) - yr_renovated END END AS years_since_renovation,
    CASE WHEN yr_renovated > 0 THEN CASE WHEN year(sale_date) - yr_renovated < 0 THEN 0.0 ELSE year(sale_date) - yr_renovated END
         ELSE CASE WHEN year(sale_date) - yr_built < 0 THEN 0.0 ELSE year(sale_date) - yr_built END END AS renovation_recency,
    COALESCE(sqft_above, 0) + COALESCE(sqft_basement, 0) AS total_sqft,
    CASE WHEN sqft_lot <> 0 THEN sqft_living / sqft_lot END AS living_to_lot_ratio,
    CASE WHEN COALESCE(sqft_above, 0) + COALESCE(sqft_basement, 0) <> 0 THEN sqft_basement / (COALESCE(sqft_above, 0) + COALESCE(sqft_basement, 0)) END AS basement_share,
    CASE WHEN bedrooms <> 0 THEN bathrooms / bedrooms END AS bathrooms_per_bedroom,
    CASE WHEN floors <> 0 THEN sqft_living / floors END AS sqft_per_floor,
    CASE WHEN sqft_living15 <> 0 THEN sqft_living / sqft_living15 END AS relative_living_area,
    CASE WHEN sqft_lot15 <> 0 THEN sqft_lot / sqft_lot15 END AS relative_lot_size,
    sin(2 * pi() * (month(sale_date) - 1) / 12.0) AS sale_month_sin,
    cos(2 * pi() * (month(sale_date) - 1) / 12.0) AS sale_month_cos,
    CAST(CAST(floor(yr_built / 10) * 10 AS BIGINT) AS VARCHAR) AS build_decade,
    CAST(round_even(lat * 10, 0) / 10 AS VARCHAR) AS lat_bin,
    CAST(round_even(long * 10, 0) / 10 AS VARCHAR) AS long_bin,
    CAST(round_even(lat * 100, 0) / 100 AS VARCHAR) || '_' || CAST(round_even(long * 100, 0) / 100 AS VARCHAR) AS geo_cell,
    2 * 6371.0 * asin(sqrt(pow(sin((radians(a.wlat) - radians(lat)) / 2), 2)
        + cos(radians(lat)) * cos(radians(a.wlat)) * pow(sin((radians(a.wlong) - radians(long)) / 2), 2))) AS distance_to_west_core,
    2 * 6371.0 * asin(sqrt(pow(sin((radians(a.elat) - radians(lat)) / 2), 2)
        + cos(radians(lat)) * cos(radians(a.elat)) * pow(sin((radians(a.elong) - radians(long)) / 2), 2))) AS distance_to_east_core,
    grade * sqft_living AS grade_living_interaction,
    grade * lat AS location_grade_interaction,
    COALESCE(waterfront, 0) + COALESCE(view, 0) AS waterfront_view_score,
    CASE WHEN sqft_living <> 0 THEN price / sqft_living END AS price_per_sqft
  FROM clean_sales c CROSS JOIN anchors a
)"""

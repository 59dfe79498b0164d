"""Defaults shared by the operators.

Column names, label maps, thresholds and anchors are parameters of the
operators; the values here are their defaults.
"""

from __future__ import annotations

# The 21 sale columns of the raw extract contract, in delivery order.
SALE_COLUMNS = [
    "id", "date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot",
    "floors", "waterfront", "view", "condition", "grade", "sqft_above",
    "sqft_basement", "yr_built", "yr_renovated", "zipcode", "lat", "long",
    "sqft_living15", "sqft_lot15",
]

# Delivery bookkeeping columns carried by each raw line.
LINE_COLUMNS = ["line_id", "file_id", "recorded_at"]

# Measures coerced straight from decimal text.
MEASURE_COLUMNS = [
    "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
    "sqft_above", "sqft_basement", "yr_built", "yr_renovated", "lat", "long",
    "sqft_living15", "sqft_lot15",
]

# Ordinal text labels and the numbers they decode to (matched upper-cased).
WATERFRONT_LABELS = {"NO": 0.0, "YES": 1.0}
VIEW_LABELS = {"NONE": 0.0, "FAIR": 1.0, "AVERAGE": 2.0, "GOOD": 3.0, "EXCELLENT": 4.0}
CONDITION_LABELS = {"POOR": 1.0, "FAIR": 2.0, "AVERAGE": 3.0, "GOOD": 4.0, "VERY GOOD": 5.0}
ORDINAL_LABELS = {
    "waterfront": WATERFRONT_LABELS,
    "view": VIEW_LABELS,
    "condition": CONDITION_LABELS,
}

# The decoded sale columns in clean-table order; two lines equal in all of
# them are one sale.
DECODED_COLUMNS = [
    "property_id", "sale_date", "price", "bedrooms", "bathrooms", "sqft_living",
    "sqft_lot", "floors", "waterfront", "view", "condition", "grade",
    "sqft_above", "sqft_basement", "yr_built", "yr_renovated", "zipcode", "lat",
    "long", "sqft_living15", "sqft_lot15",
]

NUMERIC_SALE_COLUMNS = [c for c in DECODED_COLUMNS if c not in ("property_id", "sale_date", "zipcode")]

# Range checks on raw numeric text: value <= 0 is a violation for the first
# list, value < 0 for the second.
NON_POSITIVE_CHECKS = ["price", "sqft_living", "sqft_lot", "sqft_above", "sqft_living15", "sqft_lot15"]
NEGATIVE_CHECKS = ["bedrooms", "bathrooms", "floors", "grade", "sqft_basement", "yr_built", "yr_renovated"]
LABEL_CHECKS = ["waterfront", "view", "condition", "grade"]

# Sale-date encodings accepted, tried in this order.
DATE_FORMATS = ["yyyyMMdd'T'HHmmss", "yyyy-MM-dd", "M/d/yyyy"]

# Great-circle radius in km and the default anchors (west and east cores).
EARTH_RADIUS_KM = 6371.0
DEFAULT_ANCHORS = {"west_core": (47.6062, -122.3321), "east_core": (47.6101, -122.2015)}

# Workflow defaults.
SEED = 42
TRAIN_FRACTION = 0.70
VALIDATION_FRACTION = 0.15
TEST_FRACTION = 0.15
N_SPLITS = 5
ALPHA = 0.1
N_BANDS = 5
MIN_PRICE_BAND_SAMPLES = 300
MIN_SEGMENT_SAMPLES = 200
IQR_MULTIPLIER = 1.5

# Anomaly thresholds.
RISK_HIGH_RATIO = 1.2
RISK_MEDIUM_RATIO = 1.05
RISK_HIGH_SUPPORT = 0.55
RISK_MEDIUM_SUPPORT = 0.75
STRONG_SCORE = 0.18
MODERATE_SCORE = 0.10
STRONG_SUPPORT = 0.75

# Anomaly flag values, in report order.
FLAG_WITHIN = "within_expected_range"
FLAG_OVER = "potentially_over_valued"
FLAG_UNDER = "potentially_under_valued"
FLAG_INSUFFICIENT = "insufficient_history"
ANOMALY_FLAGS = [FLAG_WITHIN, FLAG_OVER, FLAG_UNDER, FLAG_INSUFFICIENT]

# Columns that must never be predictors: the target and values derived from it.
LEAKAGE_COLUMNS = ["price", "price_per_sqft", "fair_value_hat", "fair_value_hat_oof", "valuation_gap", "anomaly_score"]

# Categorical (text) predictors, one-hot encoded.
CATEGORICAL_FEATURES = ["zipcode", "build_decade", "lat_bin", "long_bin", "geo_cell"]

# Base predictors: the raw sale measures plus calendar and age features.
BASE_FEATURES = [
    "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront",
    "view", "condition", "grade", "sqft_above", "sqft_basement", "yr_built",
    "yr_renovated", "zipcode", "lat", "long", "sqft_living15", "sqft_lot15",
    "sale_year", "sale_month", "sale_quarter", "house_age", "renovated_flag",
    "years_since_renovation",
]

# Enhanced predictors derived from the base ones.
ENHANCED_FEATURES = [
    "total_sqft", "living_to_lot_ratio", "basement_share", "bathrooms_per_bedroom",
    "sqft_per_floor", "relative_living_area", "relative_lot_size",
    "sale_month_sin", "sale_month_cos", "build_decade", "lat_bin", "long_bin",
    "geo_cell", "distance_to_west_core", "distance_to_east_core",
    "grade_living_interaction", "location_grade_interaction",
    "waterfront_view_score", "renovation_recency",
]

# Segmentation features, and the enhanced additions.
SEGMENT_FEATURES = [
    "sqft_living", "sqft_lot", "bedrooms", "bathrooms", "floors", "grade",
    "condition", "house_age", "lat", "long", "sqft_living15",
]
SEGMENT_ENHANCED_FEATURES = [
    "total_sqft", "living_to_lot_ratio", "bathrooms_per_bedroom",
    "relative_living_area", "renovated_flag", "distance_to_west_core",
    "distance_to_east_core", "waterfront_view_score", "grade_living_interaction",
]

# Segment selection score weights: silhouette - 0.12 DB + 0.20 balance - 0.10 small share.
SELECT_K_WEIGHTS = {"davies_bouldin": 0.12, "balance": 0.20, "small_share": 0.10}
K_RANGE = tuple(range(3, 11))

# Candidate ranking: rmse + 0.20 q5_mae + 0.05 |q5 signed error|.
RANK_Q5_MAE_WEIGHT = 0.20
RANK_Q5_SIGNED_WEIGHT = 0.05

MACHINE_EPSILON = 2.220446049250313e-16

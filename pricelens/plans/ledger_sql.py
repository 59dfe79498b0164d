"""Reference SQL (DuckDB) for the stand-in calibration, ledger and diagnostics jobs.

The statements run over views named after the stored tables (house_sales,
appraisals, market_anchors) and restate each job's result in plain SQL with
single-node windows; tests compare the Spark jobs with them.
"""

from pricelens.operators.cleaning import CLEAN_SALES_CTES
from pricelens.operators.features import SALE_FEATURES_CTE
from pricelens.operators.splits import TIME_SPLIT_CTE

# Clean sales with features, time order, split, expanding folds and the
# assessor's current total appraisal as the stand-in fair value.
APPRAISED_CTES = CLEAN_SALES_CTES + "," + SALE_FEATURES_CTE + "," + TIME_SPLIT_CTE + """,
folds AS (
  SELECT *, greatest(2, least(5, m - 1)) AS s_f, m // (greatest(2, least(5, m - 1)) + 1) AS t_f
  FROM (SELECT *, count(*) FILTER (WHERE split <> 'test') OVER () AS m FROM split_sales)
),
folded AS (
  SELECT * EXCLUDE (s_f, t_f),
         CASE WHEN seq >= m - s_f * t_f AND seq < m THEN CAST((seq - (m - s_f * t_f)) // t_f AS INTEGER) END AS fold,
         CASE WHEN seq >= m - s_f * t_f AND seq < m THEN ((seq - (m - s_f * t_f)) // t_f) * t_f + (m - s_f * t_f) END AS train_rows
  FROM folds
),
latest AS (
  SELECT property_id, tax_year, land_value + improvement_value AS total_value FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id, tax_year ORDER BY appraised_on DESC, appraisal_id DESC) AS rn
    FROM appraisals) WHERE rn = 1
),
appraised AS (
  SELECT s.*, l.total_value AS fair_value_hat
  FROM folded s LEFT JOIN latest l ON l.property_id = s.property_id AND l.tax_year = year(s.sale_date)
),
calib AS (
  SELECT fair_value_hat AS f, abs(price - fair_value_hat) AS residual, zipcode AS segment
  FROM appraised WHERE split IN ('train', 'validation') AND fair_value_hat IS NOT NULL
),
gq AS (
  SELECT n, k, (SELECT residual FROM (SELECT residual, row_number() OVER (ORDER BY residual) AS rn FROM calib) r
                WHERE r.rn = least(n, k + 1)) AS g
  FROM (SELECT count(*) AS n, CAST(ceil((count(*) + 1) * CAST(0.9 AS DOUBLE)) AS BIGINT) AS k FROM calib)
),
qs AS (SELECT quantile_cont(f, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q, count(*) AS n_calibration FROM calib),
edges AS (
  SELECT CASE WHEN len(list_distinct(q)) > 2 THEN list_slice(list_sort(list_distinct(q)), 2, len(list_distinct(q)) - 1)
              ELSE CAST([] AS DOUBLE[]) END AS edges, n_calibration
  FROM qs
),
calib_b AS (
  SELECT c.*, CASE WHEN len(e.edges) = 0 THEN 'Q1' ELSE 'Q' || (1 + len(list_filter(e.edges, lambda x: x < c.f))) END AS band
  FROM calib c CROSS JOIN edges e
),
slices_long AS (
  SELECT 'price_band' AS slice_type, band AS slice_value, residual FROM calib_b
  UNION ALL SELECT 'segment', segment, residual FROM calib_b
),
ranked_slices AS (
  SELECT *, row_number() OVER (PARTITION BY slice_type, slice_value ORDER BY residual) AS rn,
         count(*) OVER (PARTITION BY slice_type, slice_value) AS c
  FROM slices_long
),
slices AS (
  SELECT slice_type, slice_value, c AS count,
         least(1.0, c / CASE WHEN slice_type = 'price_band' THEN 300.0 ELSE 200.0 END) AS w,
         max(CASE WHEN rn = least(c, CAST(ceil((c + 1) * CAST(0.9 AS DOUBLE)) AS BIGINT) + 1) THEN residual END) AS slice_q,
         avg(residual) AS mean_abs_residual
  FROM ranked_slices GROUP BY slice_type, slice_value, c
),
slice_table AS (
  SELECT slice_type, slice_value, count, w AS shrink_weight, slice_q,
         greatest((SELECT g FROM gq), w * slice_q + (1 - w) * (SELECT g FROM gq)) AS local_q_hat, mean_abs_residual
  FROM slices
),
banded AS (
  SELECT a.*, CASE WHEN len(e.edges) = 0 THEN 'Q1' WHEN a.fair_value_hat IS NULL THEN NULL
                   ELSE 'Q' || (1 + len(list_filter(e.edges, lambda x: x < a.fair_value_hat))) END AS price_band
  FROM appraised a CROSS JOIN edges e
),
intervals0 AS (
  SELECT b.*, COALESCE(sb.local_q_hat, (SELECT g FROM gq)) AS band_q_hat, COALESCE(ss.local_q_hat, (SELECT g FROM gq)) AS segment_q_hat,
         COALESCE(sb.count, 0) AS band_support_n, COALESCE(ss.count, 0) AS segment_support_n
  FROM banded b
  LEFT JOIN slice_table sb ON sb.slice_type = 'price_band' AND sb.slice_value IS NOT DISTINCT FROM b.price_band
  LEFT JOIN slice_table ss ON ss.slice_type = 'segment' AND ss.slice_value IS NOT DISTINCT FROM b.zipcode
),
intervals AS (
  SELECT *, greatest(band_q_hat, segment_q_hat) AS q_hat,
         fair_value_hat - greatest(band_q_hat, segment_q_hat) AS lower_bound,
         fair_value_hat + greatest(band_q_hat, segment_q_hat) AS upper_bound,
         2 * greatest(band_q_hat, segment_q_hat) + 0 * fair_value_hat AS interval_width0
  FROM intervals0
),
ledger0 AS (
  SELECT *, upper_bound - lower_bound AS interval_width, price - fair_value_hat AS valuation_gap,
         CASE WHEN upper_bound - lower_bound <> 0 THEN (price - fair_value_hat) / (upper_bound - lower_bound) END AS anomaly_score,
         CASE WHEN fair_value_hat IS NULL THEN 'insufficient_history'
              WHEN price < lower_bound THEN 'potentially_under_valued'
              WHEN price > upper_bound THEN 'potentially_over_valued'
              ELSE 'within_expected_range' END AS anomaly_flag,
         round_even((least(1.0, segment_support_n / 200.0) + least(1.0, band_support_n / 300.0)) / 2, 3) AS support_score
  FROM intervals
),
ledger1 AS (
  SELECT *,
    CASE WHEN fair_value_hat IS NULL OR q_hat / greatest((SELECT g FROM gq), 1e-9) >= 1.2 OR support_score < 0.55 THEN 'high'
         WHEN q_hat / greatest((SELECT g FROM gq), 1e-9) >= 1.05 OR support_score < 0.75 THEN 'medium'
         ELSE 'low' END AS slice_risk_level,
    CASE WHEN fair_value_hat IS NULL THEN 'insufficient_history'
         WHEN abs(anomaly_score) >= 0.18 AND support_score >= 0.75 THEN 'strong'
         WHEN abs(anomaly_score) >= 0.10 THEN 'moderate'
         ELSE 'limited' END AS evidence_strength
  FROM ledger0
),
pricing_ledger AS (
  SELECT sale_key, CAST(property_id AS VARCHAR) AS property_id, strftime(sale_date, '%Y-%m-%d') AS sale_date, zipcode,
         price AS observed_price, fair_value_hat, lower_bound, upper_bound, interval_width, q_hat, support_score,
         slice_risk_level, evidence_strength, valuation_gap, anomaly_flag, anomaly_score, data_quality_flag
  FROM ledger1
),
frame0 AS (
  SELECT l.*, f.seq, f.house_age, f.living_to_lot_ratio, f.renovated_flag, f.sqft_living, f.grade, f.distance_to_west_core,
         CASE WHEN l.zipcode IS NOT NULL THEN 'zip_' || l.zipcode END AS segment_label,
         abs(l.observed_price - l.fair_value_hat) AS abs_error,
         CASE WHEN l.observed_price <> 0 THEN 100.0 * abs(l.observed_price - l.fair_value_hat) / l.observed_price END AS ape,
         COALESCE(l.lower_bound <= l.observed_price AND l.observed_price <= l.upper_bound, false) AS within_interval,
         row_number() OVER (ORDER BY l.observed_price, f.seq) AS r, count(*) OVER () AS n_rows,
         least(5, (SELECT count(DISTINCT price) FROM clean_sales)) AS q
  FROM pricing_ledger l LEFT JOIN ordered f USING (sale_key)
),
frame AS (
  SELECT * EXCLUDE (r, n_rows, q),
         'Q' || CAST(CASE WHEN n_rows = 1 THEN 1 ELSE greatest(1, ceil((r - 1) * q / (n_rows - 1))) END AS INTEGER) AS price_band
  FROM frame0
),
frame_long AS (
  SELECT 'segment' AS slice_type, segment_label AS slice_value, * FROM frame
  UNION ALL SELECT 'price_band', price_band, * FROM frame
)"""

_W = "WITH " + APPRAISED_CTES + "\n"

BAND_EDGES_SQL = _W + "SELECT edges, n_calibration FROM edges"
PREDICTION_BANDS_SQL = _W + "SELECT sale_key, price_band FROM banded"
CONFORMAL_QUANTILE_SQL = _W + "SELECT n, k, g FROM gq"
SLICE_CALIBRATION_SQL = _W + "SELECT * FROM slice_table"
LOCAL_CONFORMAL_INTERVALS_SQL = _W + """
SELECT sale_key, fair_value_hat, price_band, band_q_hat, segment_q_hat, band_support_n, segment_support_n, q_hat,
       lower_bound, upper_bound, upper_bound - lower_bound AS interval_width FROM intervals"""
INTERVAL_QUALITY_SQL = _W + """
SELECT count(*) AS n, avg(CASE WHEN COALESCE(lower_bound <= price AND price <= upper_bound, false) THEN 1.0 ELSE 0.0 END) AS empirical_coverage,
       avg(upper_bound - lower_bound) AS average_interval_width, quantile_cont(upper_bound - lower_bound, 0.5) AS median_interval_width
FROM intervals WHERE split = 'test'"""
HOLDOUT_BAND_COVERAGE_SQL = _W + """
, t AS (SELECT *, row_number() OVER (ORDER BY price, seq) AS r, count(*) OVER () AS n_rows,
                 least(5, count(DISTINCT price) OVER ()) AS q FROM intervals WHERE split = 'test')
SELECT 'Q' || CAST(CASE WHEN n_rows = 1 THEN 1 ELSE greatest(1, ceil((r - 1) * q / (n_rows - 1))) END AS INTEGER) AS price_band,
       count(*) AS count, avg(CASE WHEN COALESCE(lower_bound <= price AND price <= upper_bound, false) THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(upper_bound - lower_bound) AS mean_width
FROM t GROUP BY 1 ORDER BY 1"""
PRICING_LEDGER_SQL = _W + "SELECT * FROM pricing_ledger"
TOP_ANOMALIES_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY abs(anomaly_score) DESC, sale_key) AS INTEGER) AS rank, sale_key, property_id, anomaly_score,
       anomaly_flag, observed_price, fair_value_hat
FROM pricing_ledger WHERE anomaly_score IS NOT NULL ORDER BY abs(anomaly_score) DESC, sale_key LIMIT 3"""
ANOMALY_COUNTS_SQL = _W + """
SELECT f.anomaly_flag, count(l.sale_key) AS count
FROM (VALUES ('within_expected_range'), ('potentially_over_valued'), ('potentially_under_valued'), ('insufficient_history')) f(anomaly_flag)
LEFT JOIN pricing_ledger l USING (anomaly_flag) GROUP BY f.anomaly_flag"""
ANOMALY_CASEBOOK_SQL = _W + """
, c AS (
  SELECT 'over' AS case_type, row_number() OVER (ORDER BY anomaly_score DESC NULLS LAST, sale_key) AS case_rank, * FROM pricing_ledger WHERE anomaly_flag = 'potentially_over_valued'
  UNION ALL SELECT 'under', row_number() OVER (ORDER BY anomaly_score ASC NULLS LAST, sale_key), * FROM pricing_ledger WHERE anomaly_flag = 'potentially_under_valued'
  UNION ALL SELECT 'within', row_number() OVER (ORDER BY abs(anomaly_score) ASC NULLS LAST, sale_key), * FROM pricing_ledger WHERE anomaly_flag = 'within_expected_range'
  UNION ALL SELECT 'insufficient', row_number() OVER (ORDER BY observed_price DESC NULLS LAST, sale_key), * FROM pricing_ledger WHERE anomaly_flag = 'insufficient_history'
)
SELECT case_type, CAST(case_rank AS INTEGER) AS case_rank, sale_key, anomaly_flag, anomaly_score, observed_price, fair_value_hat, lower_bound, upper_bound
FROM c WHERE (case_type IN ('over', 'under') AND case_rank <= 3) OR (case_type = 'within' AND case_rank <= 2)
          OR (case_type = 'insufficient' AND case_rank <= 1)"""
CASE_EXAMPLES_SQL = _W + """
, c AS (
  SELECT 'over' AS case_type, row_number() OVER (ORDER BY abs(anomaly_score) DESC NULLS LAST, sale_key) AS case_rank, * FROM pricing_ledger WHERE anomaly_flag = 'potentially_over_valued'
  UNION ALL SELECT 'under', row_number() OVER (ORDER BY abs(anomaly_score) DESC NULLS LAST, sale_key), * FROM pricing_ledger WHERE anomaly_flag = 'potentially_under_valued'
  UNION ALL SELECT 'within', row_number() OVER (ORDER BY abs(anomaly_score) ASC NULLS LAST, sale_key), * FROM pricing_ledger WHERE anomaly_flag = 'within_expected_range'
  UNION ALL SELECT 'insufficient', row_number() OVER (ORDER BY sale_date ASC NULLS LAST, sale_key), * FROM pricing_ledger WHERE anomaly_flag = 'insufficient_history'
)
SELECT case_type, CAST(case_rank AS INTEGER) AS case_rank, sale_key, round_even(observed_price, 2) AS observed_price,
       round_even(fair_value_hat, 2) AS fair_value_hat, round_even(anomaly_score, 4) AS anomaly_score
FROM c WHERE (case_type IN ('over', 'under') AND case_rank <= 3) OR (case_type IN ('within', 'insufficient') AND case_rank <= 1)"""
DIAGNOSTIC_FRAME_SQL = _W + """
SELECT sale_key, segment_label, price_band, abs_error, ape, within_interval, house_age, living_to_lot_ratio FROM frame"""
ERROR_BY_SLICE_SQL = _W + """
SELECT slice_type, slice_value, count(*) AS count, sqrt(avg((observed_price - fair_value_hat) ^ 2)) AS rmse, avg(abs_error) AS mae,
       avg(ape) AS mape, quantile_cont(abs_error, 0.5) AS median_abs_error, avg(observed_price - fair_value_hat) AS mean_signed_error
FROM frame_long WHERE fair_value_hat IS NOT NULL GROUP BY slice_type, slice_value"""
COVERAGE_BY_SLICE_SQL = _W + """
SELECT slice_type, slice_value, count(*) AS count, avg(CASE WHEN within_interval THEN 1.0 ELSE 0.0 END) AS empirical_coverage,
       avg(interval_width) AS average_interval_width, quantile_cont(interval_width, 0.5) AS median_interval_width
FROM frame_long WHERE fair_value_hat IS NOT NULL GROUP BY slice_type, slice_value"""
ANOMALIES_BY_SLICE_SQL = _W + """
, a AS (
  SELECT slice_type, slice_value,
         count(*) FILTER (WHERE anomaly_flag = 'potentially_over_valued') AS over,
         count(*) FILTER (WHERE anomaly_flag = 'potentially_under_valued') AS under,
         count(*) FILTER (WHERE anomaly_flag = 'within_expected_range') AS within,
         count(*) FILTER (WHERE anomaly_flag = 'insufficient_history') AS insufficient, count(*) AS count
  FROM frame_long WHERE slice_value IS NOT NULL GROUP BY slice_type, slice_value
)
SELECT *, over / count AS over_rate, under / count AS under_rate, within / count AS within_rate, insufficient / count AS insufficient_rate FROM a"""
SEGMENT_PROFILES_SQL = _W + """
SELECT segment_label, count(*) AS count, avg(renovated_flag) AS renovated_share,
       count(*) FILTER (WHERE anomaly_flag = 'potentially_over_valued') / count(*) AS over_rate,
       count(*) FILTER (WHERE anomaly_flag = 'potentially_under_valued') / count(*) AS under_rate,
       count(*) FILTER (WHERE anomaly_flag = 'within_expected_range') / count(*) AS within_rate,
       count(*) FILTER (WHERE anomaly_flag = 'insufficient_history') / count(*) AS insufficient_rate,
       quantile_cont(observed_price, 0.5) AS median_observed_price, quantile_cont(fair_value_hat, 0.5) AS median_fair_value_hat,
       quantile_cont(sqft_living, 0.5) AS median_sqft_living, quantile_cont(grade, 0.5) AS median_grade,
       quantile_cont(house_age, 0.5) AS median_house_age, quantile_cont(living_to_lot_ratio, 0.5) AS median_living_to_lot_ratio,
       quantile_cont(distance_to_west_core, 0.5) AS median_distance_to_west_core
FROM frame WHERE segment_label IS NOT NULL GROUP BY segment_label"""
REGRESSION_METRICS_SQL = _W + """
SELECT split, count(*) AS n, sqrt(avg((price - fair_value_hat) ^ 2)) AS rmse, avg(abs(price - fair_value_hat)) AS mae,
       100 * avg(abs(price - fair_value_hat) / greatest(abs(price), 2.220446049250313e-16)) AS mape,
       1 - sum((price - fair_value_hat) ^ 2) / (var_pop(price) * count(*)) AS r2
FROM appraised WHERE fair_value_hat IS NOT NULL GROUP BY split"""
UPPER_TAIL_METRICS_SQL = _W + """
, r AS (SELECT split, price, fair_value_hat, row_number() OVER (PARTITION BY split ORDER BY price, seq) AS rk,
               count(*) OVER (PARTITION BY split) AS n_rows, least(5, count(DISTINCT price) OVER (PARTITION BY split)) AS q
        FROM appraised WHERE fair_value_hat IS NOT NULL),
b AS (SELECT *, CASE WHEN n_rows = 1 THEN 1 ELSE greatest(1, ceil((rk - 1) * q / (n_rows - 1))) END AS band FROM r),
h AS (SELECT split, max(CASE WHEN band = 5 THEN 1 ELSE 0 END) AS has_q5 FROM b GROUP BY split)
SELECT split, count(*) AS q5_count, sqrt(avg((price - fair_value_hat) ^ 2)) AS q5_rmse, avg(abs(price - fair_value_hat)) AS q5_mae,
       avg(price - fair_value_hat) AS q5_mean_signed_error
FROM b JOIN h USING (split) WHERE h.has_q5 = 0 OR band = 5 GROUP BY split"""

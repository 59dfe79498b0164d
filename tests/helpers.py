import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["house_sales", "landing_files", "appraisals", "market_anchors", "model_candidates"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _same(u, v, tol):
    if isinstance(u, (list, np.ndarray)) or isinstance(v, (list, np.ndarray)):
        u, v = list(u) if u is not None else None, list(v) if v is not None else None
        if u is None or v is None:
            return u is None and v is None
        return len(u) == len(v) and all(_same(a, b, tol) for a, b in zip(u, v))
    if u is None or (isinstance(u, float) and math.isnan(u)) or u is pd.NaT:
        return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or pd.isna(v)
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return False
    if isinstance(u, (float, np.floating)) or isinstance(v, (float, np.floating)):
        return abs(float(u) - float(v)) <= tol * max(1.0, abs(float(v)))
    su, sv = str(u), str(v)
    if sv.endswith(" 00:00:00") and len(su) == 10:
        sv = sv[:10]
    return su == sv


def assert_frames_match(spark_df, expected: pd.DataFrame, key, tol: float = 1e-7):
    """Row-for-row equality by key, doubles within a relative tolerance."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    assert len(got) == len(expected), f"{len(got)} rows against {len(expected)}"
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    exp = expected[cols].sort_values(key, na_position="first").reset_index(drop=True)
    bad = []
    for c in cols:
        for i in range(len(got)):
            if not _same(got[c].iloc[i], exp[c].iloc[i], tol):
                bad.append((c, got.loc[i, key].tolist(), got[c].iloc[i], exp[c].iloc[i]))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"

"""CSV extracts placed by header, against an independent CSV reader and cases built here."""

import hashlib
import io
import os

import pandas as pd
import pytest

from helpers import data_root
from pricelens.config import SALE_COLUMNS
from pricelens.plans import extract_jobs
from pricelens.sources import extracts
from pyspark.sql import functions as F

HEADER = ",".join(SALE_COLUMNS)
VALUES = [f"v{i}" for i in range(len(SALE_COLUMNS))]


def _files(spark, bodies):
    rows = [(i, f"f{i}.csv", b) for i, b in enumerate(bodies)]
    return extracts.split_extracts(spark.createDataFrame(rows, "extract_id bigint, file_name string, body string"))


def test_odd_files(spark):
    """Texts made up for the test: reordered and repeated headers, quoting, short and long records."""
    backwards = "\ufeff\r\n" + ",".join(f" {c.upper()} " for c in reversed(SALE_COLUMNS)) + ',ID,remarks\r\n'
    backwards += ",".join(reversed(VALUES)) + ',other,"a, ""b""\r\nc"\r\n\r\n'   # a quoted line break, then a blank line
    backwards += "NA, x \r\n"                                                   # cut short
    backwards += ",".join(["z"] * (len(SALE_COLUMNS) + 3)) + "\r\n"             # a field too many
    backwards += '"null",""'
    no_grade = HEADER.replace(",grade", "") + "\n1\n"
    files = _files(spark, [backwards, no_grade, None, "", HEADER, no_grade])
    lines = {r["line_no"]: r for r in extracts.extract_lines(files).collect()}
    assert sorted(lines) == [1, 2, 4] and {r["extract_id"] for r in lines.values()} == {0}
    assert [lines[1][c] for c in SALE_COLUMNS] == VALUES
    assert (lines[2]["sqft_lot15"], lines[2]["sqft_living15"], lines[2]["id"]) == (None, " x ", None)
    assert all(lines[4][c] is None for c in SALE_COLUMNS)
    assert [(r["extract_id"], r["line_no"]) for r in extracts.set_aside_lines(files).collect()] == [(0, 3)]

    got = {r["extract_id"]: r for r in extracts.extract_manifest(files).collect()}
    assert [got[i]["status"] for i in range(6)] == ["accepted", "rejected", "empty", "rejected", "accepted", "rejected"]
    assert (got[0]["sale_lines"], got[0]["set_aside_lines"]) == (3, 1)
    assert (got[1]["absent_columns"], got[1]["sale_lines"], got[0]["absent_columns"]) == (["grade"], 0, [])
    assert got[3]["absent_columns"] == sorted(SALE_COLUMNS) and got[3]["size_bytes"] == 0
    assert [got[i]["first_extract_id"] for i in range(6)] == [0, 1, None, 3, 4, 1]
    assert got[2]["size_bytes"] is None and got[2]["sha256"] is None and got[2]["absent_columns"] is None
    assert got[0]["sha256"] == hashlib.sha256(backwards.encode()).hexdigest()
    assert got[0]["size_bytes"] == len(backwards.encode())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_extracts_match_pandas(spark, scale):
    sf_dir = os.path.join(data_root(), scale)
    if not os.path.exists(os.path.join(sf_dir, "sales_extracts.parquet")):
        pytest.skip(f"no extracts at {sf_dir}")
    stored = pd.read_parquet(os.path.join(sf_dir, "sales_extracts.parquet"))
    want, aside = {}, {}
    for extract_id, body in zip(stored["extract_id"], stored["body"]):
        if body is None:
            continue
        long_records = []
        # A first record of the right length keeps pandas from taking a longer one for an index.
        header, records = body.lstrip("\ufeff\r\n").split("\n", 1)
        text = "\n".join([header, "," * header.count(","), records])
        df = pd.read_csv(io.StringIO(text), dtype=str, engine="python", on_bad_lines=long_records.append).iloc[1:]
        df.columns = df.columns.str.strip().str.lower()
        if set(SALE_COLUMNS) <= set(df.columns):
            aside[extract_id] = len(long_records)
            want[extract_id] = [[None if pd.isna(v) else v for v in r] for r in df[SALE_COLUMNS].values]
    got = {}
    for r in extract_jobs.extract_intake(spark, sf_dir).orderBy("extract_id", "line_no").collect():
        got.setdefault(r["extract_id"], []).append([r[c] for c in SALE_COLUMNS])
    assert [k for k in want if got.get(k, []) != want[k]] == [] and set(got) <= set(want)
    manifest = {r["extract_id"]: r for r in extract_jobs.extract_manifest(spark, sf_dir).collect()}
    assert len(manifest) == len(stored)
    assert {k: (r["sale_lines"], r["set_aside_lines"]) for k, r in manifest.items() if r["status"] == "accepted"} == {
        k: (len(v), aside[k]) for k, v in want.items()}


def test_files_are_read_whole(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "\n1,2\n")
    row = extracts.read_extract_files(spark, str(tmp_path)).first()
    assert (row["file_name"], row["body"]) == ("a.csv", HEADER + "\n1,2\n")


def test_lone_carriage_return_stays_in_its_value():
    """Records end in LF or CRLF only; the text is made up for the test."""
    assert extracts.csv_records('a,b\r\nx\ry,"p\r\nq\rr"\n\r\nlast,\r') == [
        ["a", "b"], ["x\ry", "p\r\nq\rr"], ["last", "\r"]]


def test_few_files_are_in_memory_at_once(spark):
    # Made-up files.  Arrow batches would hold the records of thousands of them.
    files = spark.range(3).select(F.col("id").alias("extract_id"), F.concat(F.lit("id,price\n1,"), "id").alias("body"))
    cut = extracts.split_extracts(files)
    assert "ArrowEvalPython" not in cut._jdf.queryExecution().executedPlan().toString()
    assert {r["records"][0][1] for r in cut.collect()} == {"0", "1", "2"}

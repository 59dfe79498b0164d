"""Auditing a folder of files against its manifest."""

import hashlib

from pricelens.sources import landing


def test_matching_changed_and_missing_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "READ_BYTES", 1000)
    contents = {1: b"", 2: b"a,b\r\n1,2\n", 3: bytes(range(256)) * 50, 4: b"same", 5: b"same"}
    for i, data in contents.items():
        (tmp_path / f"{i}.csv").write_bytes(data)
    manifest = landing.landing_manifest(spark.createDataFrame([(i, str(tmp_path / f"{i}.csv")) for i in contents], "extract_id long, path string"))
    (tmp_path / "2.csv").unlink()
    (tmp_path / "4.csv").write_bytes(b"SAME")
    for _ in range(2):
        got = {r["extract_id"]: r for r in landing.landing_folder_audit(manifest).collect()}
        assert {i: r["status"] for i, r in got.items()} == {1: "match", 2: "missing", 3: "match", 4: "changed", 5: "match"}
        assert all((r["expected_size"], r["expected_sha256"]) == (len(contents[i]), hashlib.sha256(contents[i]).hexdigest())
                   for i, r in got.items())
        assert got[2]["observed_size"] is None and got[4]["observed_sha256"] == hashlib.sha256(b"SAME").hexdigest()

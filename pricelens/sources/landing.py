"""Landed extract files: digest and line-count audit, file digests."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.parsing import trim_all
from pricelens.runtime import materialize, shuffle_partitions

READ_BYTES = 8 << 20


def digest_status(declared: str = "declared_sha256", observed: str = "observed_sha256"):
    d, o = F.lower(trim_all(declared)), F.lower(trim_all(observed))
    return (F.when(F.col(declared).isNull(), F.lit("unchecked"))
            .when(F.col(observed).isNull(), F.lit("missing"))
            .when(d == o, F.lit("match"))
            .otherwise(F.lit("mismatch")))


def extract_file_audit(landing_files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per landed file: lines received, count and digest checks.

    Lines are counted per file with a map-side combined aggregate, so the
    join only sees one row per file.
    """
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    df = landing_files.join(counts, "file_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
    df = df.withColumns({"rows_match": F.col("lines") == F.col("declared_rows"), "digest_status": digest_status()})
    return df.select("file_id", "file_name", "declared_rows", "lines", "rows_match", "digest_status",
                     (F.col("rows_match") & (F.col("digest_status") == "match")).alias("file_ok"))


def files_not_ok(audit: DataFrame) -> DataFrame:
    """Files to report before intake."""
    return audit.where(~F.col("file_ok"))


def file_manifest(spark, path_glob: str) -> DataFrame:
    """Per file under ``path_glob``: name, path, size, time and SHA-256 digest.

    The binary file source reads each file as one row, so files are digested
    in parallel; a single file must stay under 2 GiB.
    """
    files = spark.read.format("binaryFile").load(path_glob)
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("filename"), "path",
        F.col("length").alias("file_size_bytes"), F.current_timestamp().alias("timestamp_utc"),
        F.sha2("content", 256).alias("checksum_sha256"))


def file_digests(files: DataFrame) -> DataFrame:
    """``files`` with the size and SHA-256 (lower-case hex) of what lies at ``path``; both null if there is no file.

    A task reads a file piece by piece, so a file may be of any size.  ``path`` must be
    absolute or a URI that every worker can read.
    """
    def read(path: str) -> tuple:
        system, inner = FileSystem.from_uri(path)
        if system.get_file_info(inner).type != FileType.File:
            return None, None
        digest, size = hashlib.sha256(), 0
        with system.open_input_stream(inner) as stream:
            while piece := stream.read(READ_BYTES):
                digest.update(piece)
                size += len(piece)
        return size, digest.hexdigest()

    @F.pandas_udf("size bigint, sha256 string")
    def found(paths: pd.Series) -> pd.DataFrame:
        read_files = pd.DataFrame([read(p) for p in paths], columns=["size", "sha256"])
        return read_files.astype({"size": "Int64"})

    spread = files.repartition(shuffle_partitions(files.sparkSession), "path")
    return spread.withColumn("_file", found("path")).select(*files.columns, "_file.size", "_file.sha256")


def landing_manifest(files: DataFrame) -> DataFrame:
    """Write down the present size and digest of each file (``extract_id``, ``path``) for later audits."""
    return materialize(file_digests(files.select("extract_id", "path")).withColumnsRenamed(
        {"size": "expected_size", "sha256": "expected_sha256"}), "landing_manifest")


def landing_folder_audit(manifest: DataFrame) -> DataFrame:
    """Which files of a manifest are intact, changed or gone, by reading them again.  Nothing is altered."""
    now = file_digests(manifest).withColumnsRenamed({"size": "observed_size", "sha256": "observed_sha256"})
    status = (F.when(F.col("observed_sha256").isNull(), "missing")
              .when(F.col("observed_sha256") == F.col("expected_sha256"), "match").otherwise("changed"))
    return materialize(now.withColumn("status", status).select(
        "extract_id", "expected_size", "expected_sha256", "observed_size", "observed_sha256", "status"), "landing_audit")


def checksum_audit(manifest: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected (filename, checksum_sha256) against the manifest:
    missing, unchecked, match or mismatch per expected file.  Nothing is deleted."""
    e = expected.select("filename", F.col("checksum_sha256").alias("expected_sha256"))
    m = manifest.select("filename", F.col("checksum_sha256").alias("actual_sha256"))
    j = e.join(m, "filename", "left")
    status = (F.when(F.col("actual_sha256").isNull(), F.lit("missing"))
              .when(F.col("expected_sha256").isNull(), F.lit("unchecked"))
              .when(F.lower(F.col("expected_sha256")) == F.lower(F.col("actual_sha256")), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return j.withColumn("status", status)


EXTRACT_FILE_AUDIT_SQL = """
WITH counts AS (SELECT file_id, count(*) AS lines FROM house_sales GROUP BY file_id),
a AS (
  SELECT f.file_id, f.file_name, f.declared_rows, COALESCE(c.lines, 0) AS lines,
         COALESCE(c.lines, 0) = f.declared_rows AS rows_match,
         CASE WHEN f.declared_sha256 IS NULL THEN 'unchecked'
              WHEN f.observed_sha256 IS NULL THEN 'missing'
              WHEN lower(trim(f.declared_sha256)) = lower(trim(f.observed_sha256)) THEN 'match'
              ELSE 'mismatch' END AS digest_status
  FROM landing_files f LEFT JOIN counts c USING (file_id)
)
SELECT *, rows_match AND digest_status = 'match' AS file_ok FROM a"""

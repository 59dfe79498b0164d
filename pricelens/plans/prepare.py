"""Shared preparation of the sale tables for the jobs.

Cleaning and the time order are computed once per session and stored table
folder.  Only the columns that a job reads in time order are sorted; features
follow from the clean ones row by row, and are written once a job reads them
again and again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.appraisals import appraisal_fair_values
from pricelens.operators.cleaning import CleaningResult, clean_sales
from pricelens.operators.features import add_sale_features, collect_anchors
from pricelens.operators.splits import add_time_order, time_split
from pricelens.runtime import materialize
from pricelens.sources.tables import read_raw_sales, read_table, table_path


@dataclass
class PreparedSales:
    """Clean sales, and on demand their ``seq``, ``split``, ``fold`` and ``train_rows`` and their features."""
    base_dir: str
    cleaning: CleaningResult
    anchors: list
    extras: dict = field(default_factory=dict)

    def _split(self) -> tuple[DataFrame, dict]:
        if "ordered" not in self.extras:
            self.extras["ordered"] = time_split(add_time_order(self.cleaning.clean))
        return self.extras["ordered"]

    @property
    def ordered(self) -> DataFrame:
        """The clean sales in time order, with their split and fold; sorted at first use."""
        return self._split()[0]

    @property
    def sizes(self) -> dict:
        return self._split()[1]

    def ordered_columns(self, *columns: str) -> DataFrame:
        """``columns``, ``seq`` and ``split`` of every clean sale, without sorting the other columns along."""
        if "ordered" in self.extras:
            return self.ordered.select(*columns, "seq", "split")
        return time_split(add_time_order(self.cleaning.clean.select(*columns)))[0].select(*columns, "seq", "split")

    @property
    def featured(self) -> DataFrame:
        """The ordered sales with their features, computed as they are read."""
        return add_sale_features(self.ordered, self.anchors)

    @property
    def table(self) -> DataFrame:
        """The ordered sales with their features, written at first use."""
        if "table" not in self.extras:
            self.extras["table"] = materialize(self.featured, "sale_features")
        return self.extras["table"]

    def split_rows(self, *splits: str) -> DataFrame:
        return self.table.where(F.col("split").isin(*splits))


_PREPARED: dict = {}


SOURCES = ("house_sales", "market_anchors", "appraisals", "model_candidates")


def _stamp(spark: SparkSession, base_dir: str) -> tuple:
    """Name, length and time of every file the jobs read, on any file system."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = []
    for name in SOURCES:
        path = hadoop.Path(table_path(base_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            files += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return tuple(sorted(files))


def prepare_sales(spark: SparkSession, base_dir: str, recorded_before: str | None = None) -> PreparedSales:
    """Clean, featured and split sales, of all lines or of those recorded before a moment.

    They are kept for the session and prepared anew once a stored table changes.
    """
    key = (spark.sparkContext.applicationId, base_dir, recorded_before)
    stamp = _stamp(spark, base_dir)
    if key in _PREPARED and _PREPARED[key][0] == stamp:
        return _PREPARED[key][1]
    raw = read_raw_sales(spark, base_dir)
    if recorded_before is not None:
        raw = raw.where(F.col("recorded_at") < F.lit(recorded_before).cast("timestamp"))
    cleaning = clean_sales(raw)
    anchors = collect_anchors(read_table(spark, base_dir, "market_anchors"))
    prepared = PreparedSales(base_dir=base_dir, cleaning=cleaning, anchors=anchors)
    _PREPARED[key] = (stamp, prepared)
    return prepared


def with_appraisal_values(prepared: PreparedSales, spark: SparkSession) -> DataFrame:
    """What calibration and the ledger need of each sale, with the assessor's stand-in fair value."""
    if "appraised" not in prepared.extras:
        appraisals = read_table(spark, prepared.base_dir, "appraisals")
        sales = prepared.ordered_columns("sale_key", "property_id", "sale_date", "zipcode", "price", "data_quality_flag")
        prepared.extras["appraised"] = materialize(appraisal_fair_values(sales, appraisals), "appraised")
    return prepared.extras["appraised"]

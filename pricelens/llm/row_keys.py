"""Tell documents apart, also those without an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.runtime import materialize

KEY = "_row_key"
#: Keys of rows without an id start here, above the usual ids.
FIRST_KEY = 1 << 62


def with_keys(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """The documents, and the column that tells them apart.

    That is the id if no row lacks one.  Else every row without an id gets a key
    of its own by its position, and the table is written so that the keys stay.
    """
    if docs.where(F.col(id_col).isNull()).isEmpty():
        return docs, id_col
    position = F.lit(FIRST_KEY) + F.monotonically_increasing_id()
    if dict(docs.dtypes)[id_col] == "string":
        position = position.cast("string")
    return materialize(docs.withColumn(KEY, F.coalesce(F.col(id_col), position)), "keyed-documents"), KEY

"""Mix sources to target weights, exact to the word.

Each source gets a share of a total word budget by its weight.  A source can
be repeated only so often; what it cannot take is shared among the others.
Within a source, documents stand in the order of a random key drawn from their
id, a running sum of their sizes is taken along that order, and the source is
cut where its budget ends.  Budgets above the source's size repeat it whole
first.

The running sum is distributed: keys are uniform, so their leading bits deal a
source of any size into even ranges; a sum per range gives every range its
starting point, and only the rows of one range are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.row_keys import with_keys

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the random key per source, as leading bits.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has one row per source, which take the weights in turn in the
    order of ``source``.  Together they take ``budget`` times all words,
    none more than ``repeats`` times its own.  The sources that hit that limit
    are those with the least size per weight, so one ordered running sum finds
    them.  The level is the number of words per unit of weight for the rest.
    """
    if not 0 <= budget <= repeats:
        raise ValueError("the budget must lie between 0 and the number of repeats")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy("source"))).withColumn(
        "_weight", weight).withColumn("_most", repeats * F.col("source_size"))
    fuller = Window.orderBy(F.col("_most") / F.col("_weight"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(fuller), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(fuller), F.lit(0.0)))
    # Along this order the level rises with each full source and falls after the last: its peak is the right one.
    return ranked.withColumn("_level", level).select("source", "source_size", F.least(
        F.max("_level").over(everything) * F.col("_weight"), F.col("_most")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, repeats: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns ``<id_col>, size, source_size, target, taken``.  ``taken`` adds up to
    the source's target, rounded to a word.  Null texts have size 0; null is a
    source of its own.  Rows that share an id share a key and are ordered by size.  The same input gives the same mix, however it is partitioned.
    """
    rows = docs.select(
        F.col(id_col).alias("_id"),
        # One key that is never null and sorts by code point, null last.
        F.coalesce(F.concat(F.lit("0"), F.col(source_col)), F.lit("1")).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_key")).withColumn(
        "_range", F.shiftrightunsigned("_key", 64 - RANGE_BITS).cast("int"))
    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, budget, repeats)
    upto = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("source", "_range", F.coalesce(F.sum("_words").over(upto), F.lit(0)).alias("_start"))
    within = Window.partitionBy("source", "_range").orderBy("_key", "_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts.join(targets, "source"), ["source", "_range"])
    whole = F.floor(F.round("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round("target").cast("bigint") - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_start") - F.col("_before")))
    return placed.select(F.col("_id").alias(id_col), "size", "source_size", "target",
                         (whole * F.col("size") + part).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, one row for each time a document is used.

    The document at a source's cut is kept whole, so a source exceeds its
    target by less than one document.  Documents without words are not used.
    Those without an id are drawn by their position in the table.
    """
    keyed, key = with_keys(docs, options.get("id_col", "doc_id"))
    taken = mix_sources(keyed, **options | {"id_col": key}).where("taken > 0").select(
        F.col(key).alias("_id"), F.ceil(F.col("taken") / F.col("size")).cast("int").alias("_uses"))
    used = keyed.join(taken, keyed[key] == taken["_id"])
    return used.withColumn("_use", F.explode(F.sequence(F.lit(1), F.col("_uses")))).select(*[keyed[c] for c in docs.columns])


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document a training mix takes, sources weighing 3, 1 and 2 in turn."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))

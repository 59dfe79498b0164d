"""Quality rules as a ledger of bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; a policy is a named set of rules, applied to the
bits alone.  New policies and ablations need no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.row_keys import with_keys
from pricelens.llm.text_arrays import Texts, repeated, slices

#: Rules by bit: the document fails where the condition holds.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 40 * n_words",
    "capitals": "100 * n_capitals > 60 * word_chars",
    "exclamations": "100 * n_exclamations > 50 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines",
}

#: Policies by version: the rules that reject a document.
POLICIES = {"base": ("few_words", "repeated_windows"), "v1": tuple(RULES)}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_exclamations")

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_CONTINUED = (np.arange(256) & 0xC0) == 0x80


def measure(t: Texts) -> dict[str, np.ndarray]:
    data, bounds = t.data, t.offsets
    dark = np.zeros(len(data) + 1, np.int8)
    dark[t.start] += 1
    dark[t.end] -= 1
    in_word = np.cumsum(dark[:-1], dtype=np.int8).astype(bool)
    line_end = np.union1d(np.flatnonzero(data == 10), bounds[1:][np.diff(bounds) > 0])
    line_start = np.concatenate([[0], line_end[:-1] + (data[np.minimum(line_end[:-1], len(data) - 1)] == 10)]
                                ) if len(line_end) else line_end
    words = np.concatenate([[0], np.cumsum(in_word)])
    full = words[line_end] > words[line_start]
    line_start, line_end = line_start[full], line_end[full]
    row = t.row_of(line_start)
    _, again = repeated(row, t.span_hash(line_start, line_end))
    first, window = t.windows(t.word_hash(), 5)
    twice, _ = repeated(t.row[first], window)
    cover = np.zeros(len(t.start) + 1, np.int64)
    cover[first[twice]] += 1
    cover[first[twice] + 5] -= 1
    return {
        "n_words": t.n_words, "word_chars": t.per_row(in_word & ~_CONTINUED[data]),
        "n_symbols": t.per_row(_SYMBOL[data]), "n_dup_lines": np.bincount(row[again], minlength=t.rows),
        "n_repeat_words": np.bincount(t.row[np.cumsum(cover[:-1]) > 0], minlength=t.rows),
        "n_lines": np.bincount(row, minlength=t.rows), "n_capitals": t.per_row(_CAPITAL[data]),
        "n_exclamations": t.per_row(data == ord("!")),
    }


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: dict[str, str] = RULES) -> DataFrame:
    """Measurements and failure bits of every document.

    Returns ``<id_col>``, the columns of MEASURES and ``failures``, whose bit i
    is the i-th rule.  Words are runs of characters other than space and U+0009
    to U+000D.  Null texts have no words.  Rows are neither dropped nor merged.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, texts in slices(batch.column(1)):
                found = measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), *[pa.array(found[m], pa.int64()) for m in MEASURES]],
                    names=[id_col, *MEASURES])

    rows = docs.select(F.col(id_col), F.col(text_col))
    kind = rows.schema[0].dataType.simpleString()
    ledger = rows.mapInArrow(measured, f"`{id_col}` {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(rules.values())]
    return ledger.withColumn("failures", sum(bits[1:], bits[0]).cast("bigint"))


def policy_bits(policy: str, rules: dict[str, str] = RULES) -> int:
    return sum(1 << i for i, rule in enumerate(rules) if rule in POLICIES[policy])


def fails(policy: str) -> Column:
    return F.col("failures").bitwiseAND(F.lit(policy_bits(policy))) != 0


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: documents failing it, and failing nothing else.

    The second number is what dropping the rule would bring back.  Documents
    are first counted per combination of bits.
    """
    bits = F.col("failures").bitwiseAND(F.lit(policy_bits(policy)))
    counts = ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"))
                               for i, r in enumerate(RULES) if r in POLICIES[policy]]))
    return counts.select("bits", "n", rule.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_only_this"))


def keep_good(docs: DataFrame, policy: str = "v1", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass a policy, with or without an id, all columns kept."""
    keyed, key = with_keys(docs, id_col)
    good = quality_ledger(keyed, key, text_col).where(~fails(policy)).select(F.col(key).alias("_good_id"))
    return keyed.join(good, keyed[key] == good["_good_id"], "left_semi").select(*docs.columns)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    ledger = quality_ledger(spark.read.parquet(f"{tables}/documents.parquet"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails("base").alias("base_failed"), (~fails("v1")).alias("kept"), "failures")

"""Remove passages that an earlier document, or the same one, already holds.

A passage counts as repeated from 20 words on.  Anchors narrow the search down:

1. Every window of 20 words is anchored at the smallest hash among its short
   word sequences.  Equal windows have equal anchors, and neighbours mostly
   share one, so there are far fewer anchors than windows.
2. An anchor that only one document holds cannot start a match between
   documents.  The windows around all others are compared by their full 20
   words; the smallest document that holds a window keeps it.
3. Repeated windows that overlap join up to maximal repeats, which are removed.

Both comparisons are grouped aggregates that combine in each task before the
shuffle, and they report back the only or first holder, never the others.  A
passage in a third of all documents thus costs one row per task, not one per
document or pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.row_keys import with_keys
from pricelens.llm.text_arrays import SLICE_BYTES, Texts, in_row, repeated, runs, slices

WINDOW_WORDS = 20
#: Words in the sequences that serve as anchors.
SEED_WORDS = 6


class Windows:
    """Runs of ``width`` units within one row: row, first unit, hash and anchor."""

    def __init__(self, units: np.ndarray, row: np.ndarray, width: int, seed: int):
        self.first = np.arange(max(0, len(units) - width + 1))
        self.first = self.first[row[self.first] == row[self.first + width - 1]]
        self.row, self.hash = row[self.first], runs(units, width)[self.first]
        self.anchor = self.hash
        if len(self.first):
            around = np.lib.stride_tricks.sliding_window_view(runs(units, seed), width - seed + 1)
            self.anchor = around.min(axis=1)[self.first]

    def starts_earlier(self, alone: pa.Array, first: pa.Array) -> np.ndarray:
        """Which windows a document with a smaller id holds too."""
        return ~self.among(self.anchor, alone) & ~self.among(self.hash, first)

    def among(self, values: np.ndarray, lists: pa.Array) -> np.ndarray:
        """Which windows' values are in the list of their row; null lists are empty."""
        size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        return np.isin(in_row(self.row, values), in_row(np.repeat(np.arange(len(lists)), size), listed))


def _distinct(ids: pa.Array, row: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    one = np.unique(in_row(row, value), return_index=True)[1]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(row[one])), pa.array(value[one].view(np.int64))],
                                      names=["_id", "_value"])


def _first_holders(found: DataFrame, name: str, only: bool = False) -> DataFrame:
    """For each document, the values it is the first (or only) one to hold."""
    held = found.groupBy("_value").agg(F.min("_id").alias("_id"), F.max("_id").alias("_last"))
    held = held.where("_id = _last") if only else held
    return held.groupBy("_id").agg(F.collect_list("_value").alias(name))


def _without(texts: Texts, removed: np.ndarray) -> pa.Array:
    """The words that stay of each row, joined by single spaces."""
    kept = np.flatnonzero(~removed)
    stays = np.zeros(len(texts.data) + 1, np.int8)
    stays[texts.start[kept]] += 1
    stays[texts.end[kept]] -= 1
    stays = np.cumsum(stays[:-1], dtype=np.int8).astype(bool)
    joint = texts.end[kept[:-1][texts.row[kept[:-1]] == texts.row[kept[1:]]]]
    data = texts.data.copy()
    data[joint], stays[joint] = 0x20, True
    offsets = np.concatenate([[0], np.cumsum(texts.per_row(stays))])
    return pa.LargeStringArray.from_buffers(texts.rows, pa.py_buffer(offsets), pa.py_buffer(data[stays])).cast(pa.string())


def with_first_holders(texts: DataFrame, windows_of: Callable[[Texts], Windows],
                       slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Adds what tells repeated windows apart to ``_id, _text`` and further columns.

    ``_alone`` lists the anchors that only this document holds, ``_first`` the
    windows around other anchors that no document with a smaller id holds.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, part in slices(batch.column(1), slice_bytes):
                windows = windows_of(part)
                yield _distinct(batch.column(0).slice(at, to - at), windows.row, windows.anchor)

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, part in slices(batch.column(1), slice_bytes):
                windows = windows_of(part)
                shared = ~windows.among(windows.anchor, batch.column("_alone").slice(at, to - at))
                yield _distinct(batch.column(0).slice(at, to - at), windows.row[shared], windows.hash[shared])

    pair = "_id bigint, _value bigint"
    alone = _first_holders(texts.mapInArrow(anchors, pair), "_alone", only=True)
    seeded = texts.join(alone, "_id", "left")
    return seeded.join(_first_holders(seeded.mapInArrow(extended, pair), "_first"), "_id", "left")


def covered(first: np.ndarray, width: int, units: int) -> np.ndarray:
    """Which units lie in one of the windows that begin at ``first``."""
    cover = np.zeros(units + 1, np.int64)
    cover[first] += 1
    cover[first + width] -= 1
    return np.cumsum(cover[:-1]) > 0


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Texts without the words that lie in a repeated window of ``width`` words.

    Returns ``<id_col>, n_words, n_removed, text``.  A window is repeated if the
    same words also start earlier: in a document with a smaller id, or further
    up in the same one.  All windows are judged on the input.  The words that
    stay are joined by one space.  Null and empty texts have no words; rows that
    share an id are not compared with each other; further columns are ignored.
    Rows without an id come after the others, each as a document of its own.
    """
    keyed, key = with_keys(docs.select(F.col(id_col).cast("bigint").alias("_given"), F.col(text_col).alias("_text")), "_given")
    texts = keyed.select(F.col(key).alias("_id"), F.coalesce("_text", F.lit("")).alias("_text"), "_given")

    def windows_of(part: Texts) -> Windows:
        return Windows(part.word_hash(), part.row, width, min(SEED_WORDS, width))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, part in slices(batch.column(1)):
                windows = windows_of(part)
                again = windows.starts_earlier(*(batch.column(c).slice(at, to - at) for c in ("_alone", "_first")))
                again |= repeated(windows.row, windows.hash)[1]
                removed = covered(windows.first[again], width, len(part.start))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_given").slice(at, to - at), pa.array(part.n_words),
                     pa.array(np.bincount(part.row[removed], minlength=part.rows)), _without(part, removed)],
                    names=[id_col, "n_words", "n_removed", "text"])

    return with_first_holders(texts, windows_of).mapInArrow(
        cleaned, f"`{id_col}` bigint, n_words bigint, n_removed bigint, text string")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what stays."""
    kept = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

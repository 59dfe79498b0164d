"""Remove byte strings that a document with a smaller id already holds.

This is the removal a suffix array with common-prefix lengths allows: every
byte goes that lies in a string of 50 bytes which also starts in an earlier
document.  Sorting every suffix of the corpus in one order would shuffle many
times its size.  Instead, documents are packed into parts of a few megabytes,
and the parts ask three questions, each about far fewer strings than the last
would be on its own:

1. Texts are cut into segments where their own content says so.  Does a smaller
   id hold this whole segment?  If so, all its strings are settled.
2. Each open string has an anchor, the smallest hash among its short sequences.
   Does any other document with open strings have this anchor?  If not, nobody
   else holds the string.
3. Does a smaller id hold this very string of 50 bytes?

Settled strings need no further part in the search: the first document that
holds a string is never settled, so it always answers for the others.

Questions travel as packed arrays by hash range, one entry per part and string,
so a passage in a third of all documents is one entry per part.  The parts are
written once, bucketed by their number; answers come to them, and the texts are
not shuffled again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.substring_dedup import covered
from pricelens.llm.text_arrays import byte_runs, byte_spans, mix, slices
from pricelens.runtime import checkpoint_dir, materialize, shuffle_partitions

WINDOW_BYTES = 50
#: Bytes in the sequences that serve as anchors and decide where segments begin.
SEED_BYTES = 32
#: Mean distance between the beginnings of segments.
SEGMENT_BYTES = 64
#: Bytes of text in a part; a longer text is a part of its own.
PART_BYTES = 2 << 20

#: Stands for a missing id, which comes after all others.
NO_ID = (1 << 63) - 1

_PART = "part bigint, n_bytes bigint, ids binary, sizes binary, texts binary"
_QUESTION = "range bigint, part bigint, hashes binary, ids binary"


def span_cover(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which positions lie in one of the spans, which do not overlap."""
    edge = np.zeros(size + 1, np.int8)
    edge[start] += 1
    edge[end] -= 1
    return np.cumsum(edge[:-1], dtype=np.int8).astype(bool)


class Question:
    """Distinct hashes in ascending order, each with the first row that holds it."""

    def __init__(self, hashes: np.ndarray, row: np.ndarray):
        self.row = row
        self.hashes, self.at, self.group = np.unique(hashes, return_index=True, return_inverse=True)
        self.first_row = row[self.at]


class Part:
    """The documents of a part by ascending id, and the strings that are still open."""

    def __init__(self, row: dict, width: int):
        self.ids, sizes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
        self.offsets, self.width = np.concatenate([[0], np.cumsum(sizes)]), width
        self.data = np.frombuffer(pa.decompress(row["texts"], int(self.offsets[-1]), "zstd", asbytes=True), np.uint8)
        self.size = max(0, len(self.data) - width + 1)
        #: Where a string of full width begins that does not cross documents.
        long = sizes >= width
        self.last = self.offsets[1:] - width + 1
        self.open = span_cover(self.offsets[:-1][long], self.last[long], len(self.data))[: self.size]
        self.removed = np.zeros(len(self.data), bool)
        self.seeds = byte_runs(self.data, min(SEED_BYTES, width))

    def row_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, position, side="right") - 1

    def earlier(self, asked: Question, answer: np.ndarray) -> np.ndarray:
        """For each row's hash, whether a smaller id holds it, in this part or another."""
        return answer[asked.group] | (self.ids[asked.first_row][asked.group] < self.ids[asked.row])

    def ask_segments(self) -> Question:
        cut = self.seeds[: self.size] < np.uint64((1 << 64) // SEGMENT_BYTES)
        cut[self.offsets[:-1][self.offsets[:-1] < self.size]] = True
        self.begin = np.flatnonzero(cut & self.open)
        row = self.row_of(self.begin)
        self.end = np.minimum(np.append(self.begin[1:], len(self.data)), self.last[row])
        return Question(byte_spans(self.data, self.begin, self.end + self.width - 1), row)

    def settle_segments(self, asked: Question, answer: np.ndarray) -> None:
        held = self.earlier(asked, answer)
        settled = span_cover(self.begin[held], self.end[held], self.size)
        self.open &= ~settled
        self.removed |= covered(np.flatnonzero(settled), self.width, len(self.data))

    def ask_anchors(self) -> Question:
        least, reach, need = self.seeds, 1, self.width - min(SEED_BYTES, self.width) + 1
        while reach < need:
            step = min(reach, need - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        same = np.zeros(self.size + 1, bool)
        same[1:-1] = self.open[1:] & self.open[:-1] & (least[1:] == least[:-1])
        self.begin, self.end = np.flatnonzero(self.open & ~same[:-1]), np.flatnonzero(self.open & ~same[1:]) + 1
        # Smallest hashes crowd at the low end; mixed again, they fill all ranges alike.
        return Question(mix(least[self.begin]), self.row_of(self.begin))

    def settle_anchors(self, asked: Question, answer: np.ndarray) -> None:
        shared = answer.copy()
        shared[asked.group[asked.row != asked.first_row[asked.group]]] = True
        shared = shared[asked.group]
        self.open = span_cover(self.begin[shared], self.end[shared], self.size)

    def ask_strings(self) -> Question:
        self.begin = np.flatnonzero(self.open)
        return Question(byte_spans(self.data, self.begin, self.begin + self.width), self.row_of(self.begin))

    def settle_strings(self, asked: Question, answer: np.ndarray) -> None:
        self.removed |= covered(self.begin[self.earlier(asked, answer)], self.width, len(self.data))

    STEPS = ((ask_segments, settle_segments), (ask_anchors, settle_anchors), (ask_strings, settle_strings))

    def settle(self, answers: list[list[dict] | None]) -> Part:
        """Take in the answers to the first questions, each a list in the order of hash ranges."""
        for (ask, settle), found in zip(self.STEPS, answers):
            settle(self, ask(self), np.frombuffer(b"".join(a["held"] for a in found or ()), bool))
        return self


def write_parts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pack documents into parts, stored so that later joins on ``part`` leave them in place."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            rows = pa.concat_arrays([r for r, _ in held]), pa.concat_arrays([t for _, t in held])
            order = pa.array(np.argsort(rows[0].to_numpy(), kind="stable"))
            ids, texts = (column.take(order) for column in rows)
            _, _, whole = next(slices(texts, 1 << 62))
            return pa.RecordBatch.from_pylist([{
                "part": part, "n_bytes": len(whole.data), "ids": ids.to_numpy().tobytes(),
                "sizes": np.diff(whole.offsets).astype(np.int64).tobytes(),
                "texts": pa.compress(whole.data.tobytes(), "zstd", asbytes=True)}], schema)

        schema = pa.schema([("part", pa.int64()), ("n_bytes", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()),
                            ("texts", pa.binary())])
        for batch in batches:
            for at, to, texts in slices(batch.column(1), PART_BYTES):
                if held and size + len(texts.data) > PART_BYTES:
                    yield packed()
                    part, held, size = part + 1, [], 0
                held.append((batch.column(0).slice(at, to - at), batch.column(1).slice(at, to - at).cast(pa.large_string())))
                size += len(texts.data)
        if held:
            yield packed()

    spark, name = docs.sparkSession, f"text_parts_{uuid.uuid4().hex}"
    buckets = shuffle_partitions(spark)
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)), F.coalesce(F.col(text_col), F.lit("")))
    rows.mapInArrow(pack, _PART).repartition(buckets, "part").write.bucketBy(buckets, "part").option(
        "path", f"{checkpoint_dir(spark).rstrip('/')}/pricelens-tables/{name}").saveAsTable(name)
    return spark.table(name)


def ask(parts: DataFrame, step: int, width: int, bits: int) -> DataFrame:
    """Put a question of ``Part.STEPS`` to all parts: ``part, answer<step>``.

    Hashes meet in 2**bits ranges.  Anchors only rule strings out, so 32 bits
    of theirs below the range will do, and any other part that has one counts.
    """
    anchors = step == 1

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                part = Part(row, width).settle([row[f"answer{i}"] for i in range(step)])
                asked = Part.STEPS[step][0](part)
                ranges = (asked.hashes >> np.uint64(64 - bits)).astype(np.int64)
                bounds = np.append(np.flatnonzero(np.diff(ranges, prepend=-1)), len(ranges))
                hashes = (asked.hashes >> np.uint64(32 - bits)).astype(np.uint32) if anchors else asked.hashes
                ids = np.zeros(0, np.int64) if anchors else part.ids[asked.first_row]

                def blobs(values: np.ndarray, ends: np.ndarray) -> pa.Array:
                    offsets = (ends * values.itemsize).astype(np.int32)
                    return pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                                 [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])

                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges[bounds[:-1]]), pa.array(np.full(len(bounds) - 1, row["part"])), blobs(hashes, bounds),
                     blobs(ids, bounds * (not anchors))], names=["range", "part", "hashes", "ids"])

    def answers(table: pa.Table) -> pa.Table:
        blobs = table["hashes"].to_pylist()
        _, group = np.unique(np.frombuffer(b"".join(blobs), np.uint32 if anchors else np.uint64), return_inverse=True)
        if anchors:
            held = np.bincount(group)[group] > 1
        else:
            ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
            first = np.full(group.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, group, ids)
            held = first[group] < ids
        ends = np.cumsum([0] + [len(b) // (4 if anchors else 8) for b in blobs])
        flags = held.tobytes()
        return pa.table({"part": table["part"], "range": table["range"],
                         "held": pa.array([flags[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})

    found = parts.mapInArrow(questions, _QUESTION).groupBy("range").applyInArrow(
        answers, "part bigint, range bigint, held binary")
    return materialize(found.groupBy("part").agg(
        F.array_sort(F.collect_list(F.struct("range", "held"))).alias(f"answer{step}")), "repeat-answers")


def remove_repeated_bytes(docs: DataFrame, width: int = WINDOW_BYTES, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Texts without the bytes an earlier document holds in a string of ``width`` bytes.

    Returns ``<id_col>, n_bytes, n_removed, n_spans, kept`` with ``kept`` as
    binary, since a cut may fall inside a character.  Strings are judged on the
    input and never cross documents.  Null texts are empty; rows that share an
    id are not compared with each other; rows without one come last; further columns are ignored.
    """

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                part = Part(row, width).settle([row[f"answer{i}"] for i in range(len(Part.STEPS))])
                removed, filled = part.removed, part.offsets[:-1][np.diff(part.offsets) > 0]
                begins = removed.copy()
                begins[1:] &= ~removed[:-1]
                begins[filled] = removed[filled]

                def per_row(flags: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[part.offsets])

                offsets = np.concatenate([[0], np.cumsum(per_row(~removed))]).astype(np.int64)
                kept = pa.Array.from_buffers(pa.large_binary(), len(part.ids),
                                             [None, pa.py_buffer(offsets), pa.py_buffer(part.data[~removed].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.ids, mask=part.ids == NO_ID), pa.array(np.diff(part.offsets)), pa.array(per_row(removed)),
                     pa.array(per_row(begins)), kept.cast(pa.binary())],
                    names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    parts = write_parts(docs, id_col, text_col)
    total = parts.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(32, max(1, (total // PART_BYTES).bit_length()))
    for step in range(len(Part.STEPS)):
        parts = parts.join(ask(parts, step, width, bits), "part", "left")
    return parts.mapInArrow(cleaned, f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes of each document an earlier one holds, and a digest of the rest."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

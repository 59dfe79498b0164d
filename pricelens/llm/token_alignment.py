"""Align the tokens that two tokenizers cut from the same text.

Both sides' tokens cover the same bytes.  Sparse matrices say which token holds
which byte; their product links the tokens that overlap.  Tokens connected by
such links form a group, the shortest stretch that both sides cut alike.  A
second product, of ids by groups, counts for each pair of ids how often they
share a group, without listing the pairs of a long group one by one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.byte_bpe import ByteBpe
from pricelens.runtime import materialize

#: Characters aligned at once, beyond at least one whole text.
SLICE = 1_000_000
#: Terms of a matrix product held at once, beyond at least one whole row.
TERMS = 2_000_000
#: The most common pairs are sent to every task (16 bytes each), so that no pair is a hot join key.
COMMON_PAIRS = 100_000


@dataclass
class Csr:
    """A sparse matrix by rows: row r has the entries ``indptr[r]`` to ``indptr[r + 1]``."""
    indptr: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int, values: np.ndarray | None = None) -> Csr:
        """From single entries; equal places are added up."""
        width = int(columns.max(initial=0)) + 1
        key = rows * width + columns
        if np.any(key[1:] < key[:-1]):
            order = np.argsort(key, kind="stable")
            key, values = key[order], None if values is None else values[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        given = np.ones(len(key), np.int64) if values is None else values
        total = np.add.reduceat(given, first) if len(first) else given
        return cls(np.searchsorted(key[first] // width, np.arange(n_rows + 1)), key[first] % width, total)

    def times(self, other: Csr) -> Iterator[tuple[int, Csr]]:
        """The product, in blocks of whole rows with their first row.

        Each entry of a row calls up a row of ``other``; the scaled rows are added.
        """
        terms = np.diff(other.indptr)[self.columns]
        upto = np.concatenate([[0], np.cumsum(terms)])[self.indptr]
        start, n_rows = 0, len(self.indptr) - 1
        while start < n_rows:
            end = max(start + 1, int(np.searchsorted(upto, upto[start] + TERMS, "right")) - 1)
            entries = slice(self.indptr[start], self.indptr[end])
            called = terms[entries]
            row = np.repeat(np.arange(end - start), np.diff(self.indptr[start : end + 1]))
            at = np.repeat(other.indptr[self.columns[entries]] - (np.cumsum(called) - called), called) + np.arange(called.sum())
            yield start, Csr.of(np.repeat(row, called), other.columns[at], end - start,
                                np.repeat(self.values[entries], called) * other.values[at])
            start = end


@cache
def load_pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A sentencepiece model and the bytes of its pieces; loaded once per Python worker."""
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    return coder, [bytes([int(coder.id_to_piece(i)[3:5], 16)]) if coder.is_byte(i)
                   else coder.id_to_piece(i).replace("\u2581", " ").encode() for i in range(coder.get_piece_size())]


def _groups(len_a: np.ndarray, len_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token on both sides, from the links between overlapping tokens."""
    a_of_byte, b_of_byte = np.repeat(np.arange(len(len_a)), len_a), np.repeat(np.arange(len(len_b)), len_b)
    ones = np.ones(len(a_of_byte), np.int64)
    bytes_of_a = Csr(np.concatenate([[0], np.cumsum(len_a)]), np.arange(len(a_of_byte)), ones)
    b_of_bytes = Csr(np.arange(len(b_of_byte) + 1), b_of_byte, ones)
    first, last = np.empty(len(len_a), np.int64), np.empty(len(len_a), np.int64)
    for start, links in bytes_of_a.times(b_of_bytes):
        end = start + len(links.indptr) - 1
        first[start:end], last[start:end] = links.columns[links.indptr[:-1]], links.columns[links.indptr[1:] - 1]
    new = np.concatenate([[True], first[1:] > last[:-1]])
    group_a = np.cumsum(new) - 1
    return group_a, np.searchsorted(first[new], np.arange(len(len_b)), "right") - 1


@cache
def _numerals(ending: str, bits: int) -> np.ndarray:
    return np.array([f"{i}{ending}" for i in range(1 << bits)], object)


def _written(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
    """The ids in the order of their groups, A before B, each with the sign that follows it."""
    out = np.empty(len(ids_a) + len(ids_b), object)
    for ids, own, other, side, sign in ((ids_a, group_a, group_b, "left", "|"), (ids_b, group_b, group_a, "right", ";")):
        at = np.arange(len(ids)) + np.searchsorted(other, own, side)
        last = np.diff(own, append=-1) != 0
        bits = int(ids.max()).bit_length()
        out[at[last]], out[at[~last]] = _numerals(sign, bits)[ids[last]], _numerals(",", bits)[ids[~last]]
    return out.tolist()


def _aligned(coded: list[tuple[int, list[int], list[int]]], size_a: np.ndarray, size_b: np.ndarray):
    """Rows with the groups of every text, then rows with its linked pairs of ids."""
    count_a, count_b = (np.array([len(c[side]) for c in coded]) for side in (1, 2))
    ids_a, ids_b = (np.concatenate([np.array(c[side], np.int64) for c in coded]) for side in (1, 2))
    group_a, group_b = _groups(size_a[ids_a], size_b[ids_b])
    text_a = np.repeat(np.arange(len(coded)), count_a)
    n_groups = int(group_a[-1]) + 1
    links = np.bincount(group_a, minlength=n_groups) * np.bincount(group_b, minlength=n_groups)
    written, upto, group = _written(ids_a, ids_b, group_a, group_b), 0, 0
    for (row, a, b), last in zip(coded, group_a[np.cumsum(count_a) - 1].tolist()):
        text = "".join(written[upto : upto + len(a) + len(b)])[:-1]
        yield {"row": row, "n_a": len(a), "n_b": len(b), "n_groups": last + 1 - group,
               "n_links": int(links[group : last + 1].sum()), "groups": text}
        upto, group = upto + len(a) + len(b), last + 1
    # Rows of the left matrix: each text's distinct A ids.
    width = len(size_a)
    text_ids, line = np.unique(text_a * width + ids_a, return_inverse=True)
    by_group = Csr.of(line, group_a, len(text_ids))
    for start, shared in by_group.times(Csr.of(group_b, ids_b, n_groups)):
        owner = text_ids[start + np.repeat(np.arange(len(shared.indptr) - 1), np.diff(shared.indptr))]
        pair = (owner % width << 32) | shared.columns
        cuts = np.flatnonzero(np.diff(owner // width, prepend=-1, append=-2))
        for p, q in zip(cuts[:-1], cuts[1:]):
            yield {"row": coded[owner[p] // width][0], "pairs": pair[p:q], "times": shared.values[p:q]}


_SCHEMA = pa.schema([("row", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("n_links", pa.int64()), ("groups", pa.string()), ("groups_sha256", pa.string()),
                     ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def align_tokens(docs: DataFrame, bpe: ByteBpe, pieces: bytes, id_col: str = "doc_id", text_col: str = "text",
                 keep_groups: bool = True) -> DataFrame:
    """Groups of both tokenizers' tokens, and how common their links are, per document.

    Returns ``<id_col>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``
    and, unless ``keep_groups`` is false, ``groups``, written ``a1,a2|b1;a3|b2,b3``.
    A link is a pair of token occurrences of one group.  Its count is the number of
    documents in which its two ids are linked; ``n_best`` counts the links whose
    count is the highest of their A id.  Null and empty texts, and texts that the
    second tokenizer changes, have no tokens: zeros and ''.  Repeated rows each
    count as a document.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, (splitter, piece_bytes) = bpe.encoding(), load_pieces(pieces)
        size_a = np.array([len(coder.decode_single_token_bytes(i)) for i in range(coder.n_vocab)])
        size_b = np.array([len(p) for p in piece_bytes])

        def out(coded):
            part, held = [], 0
            for r in _aligned(coded, size_a, size_b) if coded else ():
                if "groups" in r:
                    r["groups_sha256"] = hashlib.sha256(r["groups"].encode()).hexdigest()
                    if not keep_groups:
                        r["groups"] = None
                part.append(r)
                held += len(r.get("pairs", ())) + 10
                if held > TERMS:
                    yield pa.RecordBatch.from_pylist(part, _SCHEMA)
                    part, held = [], 0
            yield pa.RecordBatch.from_pylist(part, _SCHEMA)

        for batch in batches:
            coded, held = [], 0
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                b = splitter.encode(text, num_threads=1)
                if b"".join([piece_bytes[i] for i in b]) == (whole := " " + text).encode():
                    coded.append((row, coder.encode_ordinary(whole), b))
                    held += len(text)
                if held > SLICE:
                    yield from out(coded)
                    coded, held = [], 0
            yield from out(coded)

    numbered = materialize(docs.select(F.col(id_col), F.col(text_col).alias("text"))
                           .withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    schema = ("row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, groups_sha256 string, "
              "pairs array<bigint>, times array<bigint>")
    aligned = materialize(numbered.where("text != ''").select("row", "text").mapInArrow(align, schema), "aligned-tokens")
    pairs = aligned.where("pairs is not null")
    counts = pairs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    counts = materialize(counts, "linked-ids")
    a_id = F.shiftright("pair", 32)
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("docs").alias("most"))
    scored = materialize(counts.join(highest, a_id == F.col("a")).select(
        "pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "scored-ids")
    common = materialize(scored.orderBy(F.col("docs").desc(), "pair").limit(COMMON_PAIRS), "common-ids")
    links = pairs.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    rare = links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(scored, "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    per_text = links.join(F.broadcast(common), "pair").select("row", "times", "docs", "best").unionByName(
        rare.select("row", "times", "docs", "best")).groupBy("row").agg(*sums)
    stats = aligned.where("n_a is not null").drop("pairs", "times").join(per_text, "row")
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("groups_sha256", *(["groups"] if keep_groups else []))]
    return numbered.select(id_col, "row").join(stats, "row", "left").select(id_col, *zero, *texts)


def aligned_documents(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Align the byte-level tokens and the sentence pieces of every document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    bpe = ByteBpe.from_file(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), bpe, pieces, keep_groups=False)

"""Byte-level BPE encoding of whole texts, long ones in parallel pieces.

The vocabulary's pattern first splits a text into pre-tokens, and merges never
cross them.  A long text is dealt out as overlapping chunks.  Where a chunk
begins, its pre-tokens may differ from those of the whole text, but no
pre-token crosses from a non-space to a following space, so from the first such
place on both agree.  Each chunk reaches to that place in its successor, which
drops what lies before it: the pieces join without gap or overlap.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters per chunk; longer texts are encoded in pieces.
CHUNK = 32_768

_RESYNC = re.compile(r"\S(?=[ \n])")


class ByteBpe:
    """A rank file and its split pattern; loaded once per Python worker."""

    _loaded: dict[int, tiktoken.Encoding] = {}

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern, self.key = ranks, pattern, hash((ranks, pattern))

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        with open(path, "rb") as f:
            return cls(f.read(), pattern)

    def encoding(self) -> tiktoken.Encoding:
        if self.key not in self._loaded:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
            self._loaded[self.key] = tiktoken.Encoding("byte_bpe", pat_str=self.pattern, mergeable_ranks=ranks,
                                                       special_tokens={})
        return self._loaded[self.key]


def chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """Overlapping chunks, each up to the first resynchronising place of the next."""
    for at in range(0, max(1, len(text)), size):
        meet = _RESYNC.search(text, at + size)
        yield text[at : meet.end() if meet else len(text)]
        if not meet:
            return


def piece(chunk: str, first: bool) -> str:
    """What a chunk adds to the text: all after its own first resynchronising place."""
    return chunk if first else chunk[re.search(r"\S(?=[ \n]|\Z)", chunk).end() :]


def _column(batch: pa.RecordBatch, *columns: pa.Array, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)


def encode_documents(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``<id_col>, ids`` (array of int).

    Special tokens are not recognised; their strings are ordinary text.  Null
    and empty texts have no ids.  Repeated rows are each encoded.  Further
    columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kind = f"`{id_col}` {rows.schema[0].dataType.simpleString()}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.encoding()
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                yield _column(part, pa.array([coder.encode_ordinary(t) for t in part.column(1).to_pylist()],
                                             pa.list_(pa.int32())), names=[id_col, "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for i in range(len(batch)):
                row += 1
                for k, chunk in enumerate(chunks(batch.column(1)[i].as_py())):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([row]), pa.array([k]),
                                                      pa.array([chunk])], names=[id_col, "_row", "_chunk", "_text"])

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.encoding()
        for batch in batches:
            for i in range(len(batch)):
                part = batch.slice(i, 1)
                ids = coder.encode_ordinary(piece(part.column(3)[0].as_py(), part.column(2)[0].as_py() == 0))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array([ids], pa.list_(pa.int32()))],
                                                 names=[id_col, "_row", "_chunk", "ids"])

    short = rows.where(F.length("_text") <= CHUNK).mapInArrow(encode, f"{kind}, ids array<int>")
    dealt = rows.where(F.length("_text") > CHUNK).mapInArrow(cut, f"{kind}, _row bigint, _chunk bigint, _text string")
    pieces = dealt.repartition("_row", "_chunk").mapInArrow(
        encode_chunks, f"{kind}, _row bigint, _chunk bigint, ids array<int>")
    joined = pieces.groupBy(id_col, "_row").agg(F.array_sort(F.collect_list(F.struct("_chunk", "ids"))).alias("_all"))
    return short.unionByName(joined.select(id_col, F.flatten("_all.ids").alias("ids")))


def decode_documents(encoded: DataFrame, bpe: ByteBpe, id_col: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the bytes of the tokens one after the other, to ``<id_col>, ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.encoding()
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                decoded = [coder.decode_bytes(ids) for ids in part.column(1).to_pylist()]
                yield _column(part, part.column(1), pa.array(decoded, pa.binary()), names=[id_col, "ids", "decoded"])

    rows = encoded.select(id_col, "ids")
    return rows.mapInArrow(decode, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>, decoded binary")


def multilingual(folder: str | None = None) -> ByteBpe:
    """The vocabulary for many languages in a folder of tokenizer files (default: TOKENIZER_DIR)."""
    return ByteBpe.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode it again, and fingerprint ids and decoded text."""
    bpe = multilingual()
    coded = decode_documents(encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), bpe), bpe)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Find license notices in texts, also misspelt ones.

A notice with at most k errors, cut into k + 1 pieces, holds one piece without
any error.  Those pieces are looked for first; only around them does a fuzzy
pattern check the whole notice and count its errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a license wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Short notices: license, wording that may hold errors, and what must follow exactly.
NOTICES = (
    ("mit", "released under the terms of the mit", "license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this", "software"),
    ("apache-2", "licensed under the apache license version", "2"),
    ("gpl-2", "the gnu general public license version", "2"),
    ("gpl-3", "the gnu general public license version", "3"),
    ("lgpl-3", "the gnu lesser general public license version", "3"),
    ("agpl-3", "the gnu affero general public license version", "3"),
    ("mpl-2", "subject to the terms of the mozilla public license v", "2"),
    ("bsd", "redistribution and use in source and binary forms with or without", "modification"),
    ("cc-by-nc", "creative commons attribution noncommercial", "4"),
    ("cc-by-sa", "creative commons attribution sharealike", "4"),
    ("cc-by", "creative commons attribution", "4"),
)

#: One error is allowed for so many characters.
CHARS_PER_ERROR = 10

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32 for b in range(256))


def normalise(text: str) -> bytes:
    """Lower-case words between single spaces, with a space at both ends."""
    words = b" " + text.encode().translate(_FOLD) + b" "
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    return words


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


@cache
def _searches() -> list[tuple[str, int, int, list[tuple[int, bytes]], regex.Pattern]]:
    """Per notice: license, length, allowed errors, seeds with their offsets, and pattern."""
    made = []
    for label, wording, ending in NOTICES:
        errors = len(wording) // CHARS_PER_ERROR
        cuts = [len(wording) * i // (errors + 1) for i in range(errors + 2)]
        seeds = [(a, wording[a:b].encode()) for a, b in zip(cuts, cuts[1:])]
        pattern = regex.compile(rb"(?b)(?<= )(?:%b){e<=%d} %b(?= )" % (wording.encode(), errors, ending.encode()))
        made.append((label, len(wording) + len(ending) + 1, errors, seeds, pattern))
    return made


def find_notices(words: bytes) -> list[tuple[str, int, int, int, int]]:
    """(license, first byte, end, errors, length) of every notice in normalised text.

    Of overlapping finds of one license, the one with the fewest errors stays.
    """
    found = []
    for label, length, errors, seeds, pattern in _searches():
        for offset, seed in seeds:
            for at in _places(words, seed):
                start = max(0, at - offset - errors - 1)
                if m := pattern.search(words, start, at - offset + length + errors + 1):
                    found.append((sum(m.fuzzy_counts), m.start(), m.end(), label, length))
    kept: list[tuple[str, int, int, int, int]] = []
    taken: dict[str, dict[int, None]] = {}
    for wrong, start, end, label, length in sorted(set(found)):
        cells = taken.setdefault(label, {})
        if start not in cells and end - 1 not in cells:
            cells.update(dict.fromkeys(range(start, end)))
            kept.append((label, start, end, wrong, length))
    return sorted(kept, key=lambda k: k[1:])


def _word_spans(words: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """First and last word (from 0) of byte spans sorted by start."""
    out, seen, at = [], 0, 0
    for start, end in spans:
        seen, at = seen + words.count(b" ", at, start), start
        out.append((seen - 1, seen - 1 + words.count(b" ", start, end)))
    return out


def scan_text(text: str) -> dict:
    """Words, places of the fixed phrases, and notices of one text."""
    words = normalise(text)
    places = sorted((at + 1, label) for phrase, label in PHRASES.items() for at in _places(words, b" %b " % phrase.encode()))
    notices = find_notices(words)
    firsts = [first for first, _ in _word_spans(words, [(at, at) for at, _ in places])]
    spans = _word_spans(words, [(start, end) for _, start, end, _, _ in notices])
    return {"n_words": words.count(b" ") - 1,
            "places": [{"license": label, "word": first} for (_, label), first in zip(places, firsts)],
            "notices": [{"license": label, "first_word": a, "last_word": b, "errors": wrong, "score": 1 - wrong / length}
                        for (label, _, _, wrong, length), (a, b) in zip(notices, spans)]}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices of every document: ``<id_col>, n_words, places, notices``.

    ``places`` lists where the fixed phrases start, ``notices`` the spans of
    notices, their errors and a score from 0 to 1.  Words are runs of digits,
    letters and characters beyond ASCII, counted from 0.  Null and empty texts
    have no words; repeated rows are each scanned; other columns are ignored.
    """
    place = pa.struct([("license", pa.string()), ("word", pa.int64())])
    notice = pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                        ("errors", pa.int64()), ("score", pa.float64())])
    rows = docs.select(id_col, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f["n_words"] for f in found], pa.int64()),
                 pa.array([f["places"] for f in found], pa.list_(place)),
                 pa.array([f["notices"] for f in found], pa.list_(notice))], names=[id_col, "n_words", "places", "notices"])

    return rows.mapInArrow(scan, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_words bigint, "
                                 "places array<struct<license: string, word: bigint>>, notices array<struct<license: string, "
                                 "first_word: bigint, last_word: bigint, errors: bigint, score: double>>")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses each document names, and how surely."""
    found = scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    best = F.coalesce(F.array_max("notices.score"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"), listed(F.col("places.license")).alias("base_labels"),
        listed(F.concat("places.license", "notices.license")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"), "notices")

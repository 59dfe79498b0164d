"""Find secrets in texts: known formats, and values that are hard to guess.

Fixed patterns catch assignments, access keys and long hex strings.  Beside
them, a value that follows a word such as "password" or "login" counts as a
secret if guessing it would take long.  The number of guesses is that of the
cheapest way to build the value from words, dates, repeats, keyboard walks and
single characters, found by dynamic programming.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|pwd|secret|token|api[ _-]?key|credentials?|login|bearer)\b["']?"""
    r"""(?:\x20+(?:is|was)\b)?\x20*[:=]?\x20*["'`]?""", re.IGNORECASE | re.ASCII)
_VALUE = re.compile(r"""[^\s"'`,;<>]*""", re.ASCII)
#: One of these is in every match of _ASSIGN and _CONTEXT.
_CUES = ("passw", "passphrase", "pwd", "secret", "token", "api", "credential", "login", "bearer")

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")

#: Words people like best in passwords, most common first.
PASSWORD_WORDS = (
    "password", "qwerty", "admin", "welcome", "letmein", "login", "master", "dragon", "monkey", "sunshine", "princess",
    "football", "baseball", "shadow", "superman", "batman", "michael", "jordan", "hunter", "ranger", "summer", "winter",
    "spring", "autumn", "flower", "cookie", "secret", "test", "guest", "root", "user", "pass", "hello", "love", "the",
    "and", "you", "changeme", "default", "example", "access", "server", "system", "computer", "internet", "database",
    "token", "money", "house", "happy", "lucky", "star", "blue", "green", "black", "white", "silver", "golden", "tiger",
    "horse", "correct", "battery", "staple", "family", "friend", "freedom", "monday", "friday", "january", "december")
#: Ordinary words and word stems by frequency: those of the multilingual byte-pair vocabulary.
_ORDINARY_WORDS = pkgutil.get_data(__package__, "words.txt").decode().split()
_WORD_COST = {word: log10(rank + 2) for rank, word in enumerate(dict.fromkeys([*PASSWORD_WORDS, *_ORDINARY_WORDS]))}
_LONGEST_WORD = max(map(len, _WORD_COST))
#: Most characters of a word or date.
_REACH = max(_LONGEST_WORD, len("2000-01-01"))

_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_WALK = {a + b for row in _KEY_ROWS for x in (row, row[::-1]) for a, b in zip(x, x[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def guess_cost(value: str, enough: float = float("inf")) -> float:
    """Powers of ten of guesses for the cheapest segmentation of a value.

    The search ends as soon as no segmentation can stay below ``enough``, and
    returns the bound reached.  A long random value thus costs no more time than
    its first few characters.
    """
    low, n = value.lower(), len(value)
    best = [0.0] + [float("inf")] * n
    walk_from = repeat_from = 0
    dates: dict[int, list[int]] = {}
    for end in range(1, n + 1):
        if m := _DATE.match(low, end - 1):
            dates.setdefault(m.end(), []).append(end - 1)
        options = [best[end - 1] + 1.0]
        for start in range(max(0, end - _LONGEST_WORD), end):
            if (word := low[start:end]) in _WORD_COST:
                options.append(best[start] + _WORD_COST[word] + (0.3 if value[start:end] != word else 0))
        options += [best[start] + (2.1 if end - start == 4 else 4.6) for start in dates.get(end, ())]
        if end > 1:
            pair = low[end - 2 : end]
            walk_from = walk_from if pair in _WALK else end - 1
            repeat_from = repeat_from if pair[0] == pair[1] else end - 1
        if end - walk_from >= 3:
            options.append(best[walk_from] + 1.7 + log10(end - walk_from))
        if end - repeat_from >= 3:
            options.append(best[repeat_from] + 1.0 + log10(end - repeat_from))
        best[end] = min(options)
        # All that follows builds on one of these.
        if best[end] >= enough:
            bound = min(best[walk_from], best[repeat_from], *best[max(0, end - _REACH) : end + 1])
            if bound >= enough:
                return bound
    return best[n]


def find_secrets(text: str, least_cost: float = 8.0) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in a text, sorted; kinds index KINDS.

    A value in a credential context is left out if a pattern's span covers all of
    it.  If the pattern stops short, the whole value is listed beside its span.
    """
    found = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    low = text.lower()
    if any(cue in low for cue in _CUES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
        base = sorted((start, end) for start, _, end in found)
        starts, reach = [start for start, _ in base], list(accumulate((end for _, end in base), max, initial=0))
        run_end = 0
        for m in _CONTEXT.finditer(text):
            start = m.end()
            if start >= run_end:  # else this value is the rest of the one before
                run_end = _VALUE.match(text, start).end()
                end, listed = start + len(text[start:run_end].rstrip(".!?:)")), False
            if (not listed and end - start >= 6 and reach[bisect_right(starts, start)] < end
                    and guess_cost(text[start:end], least_cost) >= least_cost):
                found.append((start, 3, end))
                listed = True
    return sorted(found)


def scan_secrets(docs: DataFrame, least_cost: float = 8.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets per document: ``<id_col>, spans``, an array of (kind, start, end).

    Positions are code points, end exclusive.  ``least_cost`` is the least
    power of ten of guesses at which a value in a credential context counts.
    Null and empty texts have no spans; repeated rows are each scanned.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text.as_py() or "", least_cost)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=[id_col, "spans"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(scan, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, "
                                 "spans array<struct<kind: string, start: bigint, end: bigint>>")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed by position."""
    found = scan_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))

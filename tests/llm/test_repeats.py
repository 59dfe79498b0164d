"""Repeat removal against plain Python versions."""

import random
import re
from collections import Counter

import numpy as np

from pricelens.llm import byte_dedup, exact_dedup, mixing, quality_rules, shingle_join, substring_dedup


def test_removed_passages(small_docs):
    docs = sorted((r["doc_id"], re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in small_docs.collect())
    seen, want = set(), {}
    for doc_id, words in docs:
        cut = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                cut.update(range(i, i + 20))
            seen.add(window)
        want[doc_id] = (len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut))
    got = {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeats(small_docs).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 1000
    assert substring_dedup.remove_repeats(small_docs.where("false")).collect() == []


def test_rows_without_an_id(spark):
    words = [" ".join(f"{name}{i}" for i in range(30)) for name in ("alpha", "beta", "gamma")]
    # Made-up rows: one text with and without an id, one twice without, one once.
    docs = spark.createDataFrame([(1, words[0], "a"), (None, words[0], "a"), (None, words[1], "a"), (None, words[1], "a"),
                                  (None, words[2], "a"), (2, "too short", "a")], "doc_id bigint, text string, source string")
    got = Counter((r["doc_id"], r["n_removed"], r["text"]) for r in substring_dedup.remove_repeats(docs).collect())
    assert got == Counter([(1, 0, words[0]), (None, 30, ""), (None, 0, words[1]), (None, 30, ""), (None, 0, words[2]),
                           (2, 0, "too short")])
    good = quality_rules.keep_good(docs)
    assert good.count() == 5 and good.columns == docs.columns
    for keep in (exact_dedup.drop_copies, shingle_join.keep_one_of_each):
        left = keep(good)
        assert Counter((r[0], r[1]) for r in left.collect()) == Counter([(1, words[0]), (None, words[1]), (None, words[2])])
    used = mixing.mixed_documents(left, weights=(1,), budget=2.0)
    assert Counter((r[0], r[1]) for r in used.collect()) == Counter([(1, words[0]), (None, words[1]), (None, words[2])] * 2)


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _components(docs, width, share):
    group, links = {i: i for i, _ in docs}, Counter()
    sets = [(i, _shingles(t, width)) for i, t in docs]
    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            both = len(x & y)
            if both and 100 * both >= share * (len(x) + len(y) - both):
                links.update((i, j))
                low, high = sorted((group[i], group[j]))
                if low == high:
                    continue
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i], links[i]) for i, s in sets}


def _edited(seed, n, edits):
    """A made-up text and copies of it, each with some words replaced."""
    rng = random.Random(seed)
    base = [f"{seed}w{rng.randrange(500)}" for _ in range(n)]
    for k in range(25):
        words = list(base)
        for e in range(k % (edits + 1)):
            words[rng.randrange(n)] = f"Edit{k}x{e}"
        yield " ".join(words)


def test_near_copies(spark, small_docs, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE", 7)
    monkeypatch.setattr(shingle_join, "LONG_LIST", 3)
    docs = [(r["doc_id"], r["text"]) for r in small_docs.collect()]
    docs += [(5_000_000 + 100 * s + k, t) for s in range(6) for k, t in enumerate(_edited(s, 20 + 60 * s, 3 + 2 * s))]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = {r[0]: tuple(r[1:]) for r in shingle_join.near_copies(df, 4, 85).collect()}
    assert got == _components(docs, 4, 85)
    assert shingle_join.near_copies(df.where("false")).collect() == []


def test_near_copies_of_a_repeated_id(spark):
    # Made-up rows: id 1 has two texts, each with a near copy of its own.
    words = [[f"{name}{i}" for i in range(100)] for name in ("alpha", "beta")]
    docs = spark.createDataFrame([(i, " ".join(w[cut:])) for i, w, cut in ((1, words[0], 0), (1, words[1], 0), (2, words[0], 1),
                                                                           (3, words[1], 1))], "doc_id bigint, text string")
    got = sorted(tuple(r) for r in shingle_join.near_copies(docs, 4, 85).collect())
    assert got == [(1, 97, 1, 1), (1, 97, 1, 1), (2, 96, 1, 1), (3, 96, 1, 1)]


def test_t_occurrence_counts_all(monkeypatch):
    rng = random.Random(5)
    sets = [sorted(rng.sample(range(40), rng.randrange(5, 30))) for _ in range(60)]
    lists = {v: np.array([i for i, s in enumerate(sets) if v in s]) for v in range(40)}
    for query in sets:
        for least in (1, 3, len(query)):
            want = {i: len({*s} & {*query}) for i, s in enumerate(sets)}
            for long in (2, 20, 64):
                monkeypatch.setattr(shingle_join, "LONG_LIST", long)
                flags = shingle_join.long_lists(lists, len(sets))
                got = dict(zip(*(a.tolist() for a in shingle_join.t_occurrence(query, lists, flags, least))))
                assert got == {i: n for i, n in want.items() if n >= least}


def test_removed_bytes(small_docs):
    seen, want = {}, {}
    docs = sorted((r["doc_id"], (r["text"] or "").encode()) for r in small_docs.collect())
    for doc_id, text in docs:
        for i in range(len(text) - 49):
            seen.setdefault(text[i : i + 50], doc_id)
    for doc_id, text in docs:
        cut = bytearray(len(text))
        for i in range(len(text) - 49):
            if seen[text[i : i + 50]] < doc_id:
                cut[i : i + 50] = b"\1" * 50
        want[doc_id] = (len(text), sum(cut), len(re.findall(b"\1+", bytes(cut))),
                        bytes(b for b, gone in zip(text, cut) if not gone))
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in byte_dedup.remove_repeated_bytes(small_docs).collect()}
    assert got == want
    assert byte_dedup.remove_repeated_bytes(small_docs.where("false")).collect() == []


def test_only_texts_that_are_compared_are_moved(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("id as _id", "string(id) as _text")
    wanted = rows.where("_id % 40 = 0")
    kept = {r["_id"] for r in shingle_join.likely_among(rows, wanted.select("_id")).collect()}
    assert kept >= set(range(-20_000, 20_000, 40)) and len(kept) < 1_100

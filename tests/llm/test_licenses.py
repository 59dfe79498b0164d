"""License scan against plain pattern matching, and on misspelt notices."""

import re

from pricelens.llm import license_scan


def test_phrases_match_a_plain_scan(small_docs):
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(small_docs).collect()}
    assert len(got) == small_docs.count()
    for r in small_docs.collect():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        want = sorted((i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                      if words[i : i + len(phrase.split())] == phrase.split())
        assert got[r["doc_id"]]["n_words"] == len(words)
        assert [(p["word"], p["license"]) for p in got[r["doc_id"]]["places"]] == want


# The notices below are deliberately misspelt for the test.
def test_misspelt_notices():
    found = license_scan.scan_text("Intro. Licenced under teh Apache Licence, Version 2.0! x")["notices"]
    assert [(n["license"], n["first_word"], n["last_word"]) for n in found] == [("apache-2", 1, 7)]
    assert 0 < found[0]["errors"] <= 4 and 0 < found[0]["score"] < 1
    found = license_scan.scan_text("the GNU General Public License, version 3 and the GNU Genral Public License version 2")
    assert [(n["license"], n["errors"]) for n in found["notices"]] == [("gpl-3", 0), ("gpl-2", 1)]
    assert license_scan.scan_text("The general public may license version 3 of the apache")["notices"] == []


def test_overlapping_and_adjacent_phrases():
    found = license_scan.scan_text("cc by nc cc-by-nc CC BY-NC 4.0")
    assert [p["word"] for p in found["places"]] == [0, 3, 6] and found["n_words"] == 11
    assert license_scan.scan_text("")["n_words"] == 0 == license_scan.scan_text(" .")["n_words"]

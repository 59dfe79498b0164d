"""Token alignment against lists of all pairs, with the tokenizers' own files."""

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from pricelens.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def _byte_of_character():
    """Byte-level vocabularies write unprintable bytes as the characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}


def _brute_force(texts):
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    plain, groups, linked = _byte_of_character(), {}, Counter()
    for i, text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(plain[c] for c in first.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(second.id_to_piece(t)[3:5], 16)]) if second.is_byte(t)
                   else second.id_to_piece(t).replace("▁", " ").encode() for t in b]
        groups[i] = []
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        j = k = at_a = at_b = 0
        while j < len(a):
            left, right = [a[j]], [b[k]]
            at_a, at_b, j, k = at_a + len(a_bytes[j]), at_b + len(b_bytes[k]), j + 1, k + 1
            while at_a != at_b:
                if at_a < at_b:
                    left, at_a, j = [*left, a[j]], at_a + len(a_bytes[j]), j + 1
                else:
                    right, at_b, k = [*right, b[k]], at_b + len(b_bytes[k]), k + 1
            groups[i].append((left, right))
        linked.update({(x, y) for left, right in groups[i] for x in left for y in right})
    best = defaultdict(int)
    for (x, _), n in linked.items():
        best[x] = max(best[x], n)
    out = {}
    for i, found in groups.items():
        counts = [(linked[x, y], best[x]) for left, right in found for x in left for y in right]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in found)
        out[i] = (sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(counts),
                  sum(n == m for n, m in counts), sum(n for n, _ in counts),
                  hashlib.sha256(written.encode()).hexdigest() if found else "")
    return out


def test_alignment_matches_brute_force(spark, small_docs, monkeypatch):
    # Few common pairs and small slices, so that the join and the blocks are used too.
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", 50)
    extra = spark.createDataFrame([(5_000_000, "</s><|endoftext|> ▁ x <0x41>"), (5_000_001, "aaaaaaa" * 500 + "\t\t\n  é" * 9)],
                                  "doc_id bigint, text string")
    docs = small_docs.select("doc_id", "text").unionByName(extra)
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    bpe = token_alignment.ByteBpe.from_file(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    got = {r[0]: tuple(r)[1:8] for r in token_alignment.align_tokens(docs, bpe, pieces).collect()}
    assert got == _brute_force([tuple(r) for r in docs.collect()])
    assert token_alignment.align_tokens(docs.where("false"), bpe, pieces).collect() == []


def test_product_in_blocks(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(2)
    left, right = rng.integers(0, 3, (9, 7)), rng.integers(0, 3, (7, 5))
    sparse = [token_alignment.Csr.of(*np.nonzero(m), len(m), m[np.nonzero(m)]) for m in (left, right)]
    for terms in (1, 12, 1000):
        monkeypatch.setattr(token_alignment, "TERMS", terms)
        whole = np.zeros((9, 5), int)
        for start, block in sparse[0].times(sparse[1]):
            for r in range(len(block.indptr) - 1):
                at = slice(block.indptr[r], block.indptr[r + 1])
                whole[start + r, block.columns[at]] = block.values[at]
        assert (whole == left @ right).all()

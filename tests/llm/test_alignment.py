"""Alignment of two tokenizations, against a plain comparison of all token spans."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from orbitrec.llm.alignment import Aligner, ByteTokenizer, PieceTokenizer, align_documents

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")
BYTES, PIECES = (os.path.join(VOCABULARIES, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

ODD = [
    None, "", " ", "  ", "a  b ", "a▁b", "\n", "日本語 テキスト", "👩‍👩‍👧 family", "<|endoftext|> <s> x", "a\tb\r\n c", "\x00x",
    "ﬁ ½", "x" * 20_000, " " * 5_000, "same", "same", "<0x41>",
]


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["don't", "Überraschung", "naïve", "token", "alignment,", "12345", "the", "of", "...", "été"]
    return ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(80)]


def _expected(texts: list[str | None]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(BYTES)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    spelled = [t.spelled().to_pylist() for t in (ByteTokenizer(BYTES), PieceTokenizer(PIECES))]
    documents, counts, best = [], Counter(), Counter()
    for text in texts:
        sides = []
        if text:
            ids = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            for of, table in zip(ids, spelled, strict=True):
                ends = [sum(len(table[i]) for i in of[: k + 1]) for k in range(len(of))] if len(of) < 500 else []
                if not ends:
                    for i in of:
                        ends.append((ends[-1] if ends else 0) + len(table[i]))
                sides.append([(e - len(table[i]), e, i) for e, i in zip(ends, of, strict=True)])
            if any(b"".join(t[i] for i in of) != (" " + text).encode() for of, t in zip(ids, spelled, strict=True)):
                sides = []
        a, b = sides or ([], [])
        links, begin = [], 0
        for s, e, i in a:
            while b[begin][1] <= s:
                begin += 1
            k = begin
            while k < len(b) and b[k][0] < e:
                links.append((i, b[k][2]))
                k += 1
        groups, low = [], 0
        if len(a) < 2_000:
            for high in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
                inside = [",".join(str(i) for _, e, i in side if low < e <= high) for side in (a, b)]
                groups.append("|".join(inside))
                low = high
        documents.append((len(a), len(b), links, groups))
        counts.update(links)
    for (_, i), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (n_a, n_b, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for n_a, n_b, links, groups in documents
    ]


def test_alignment_equals_comparing_all_spans(spark):
    texts = _texts()
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, block string").repartition(3)
    aligner = Aligner(ByteTokenizer(BYTES), PieceTokenizer(PIECES))
    found = {r.doc_id: r for r in align_documents(docs, aligner).collect()}
    for i, (n_a, n_b, n_links, n_best, count_sum, groups) in enumerate(_expected(texts)):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum) == (n_a, n_b, n_links, n_best, count_sum), texts[i]
        if n_a < 2_000:
            assert r.groups == groups and r.n_groups == len(groups.split(";") if groups else [])
    hashed = {r.doc_id: r.groups for r in align_documents(docs, aligner, digest=True).collect()}
    assert hashed == {i: r.groups and sha256(r.groups.encode()).hexdigest() for i, r in found.items()}


def test_documents_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id bigint, text string")
    aligner = Aligner(ByteTokenizer(BYTES), PieceTokenizer(PIECES))
    assert {tuple(r)[1:] for r in align_documents(docs, aligner).collect()} == {(0, 0, 0, 0, 0, 0, "")}
    assert align_documents(docs.limit(0), aligner).collect() == []

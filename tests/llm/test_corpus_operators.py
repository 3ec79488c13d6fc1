"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import bisect
import os
import random
import re
import sys
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from orbitrec.llm.chat import maximal_conversations, render_chat
from orbitrec.llm.components import connected_components
from orbitrec.llm.fingerprints import likeness, with_fingerprint, with_next
from orbitrec.llm.id_ranges import range_number, range_starts
from orbitrec.llm.language import LanguageModel, identify_language, train_language_model, vocabulary_pieces
from orbitrec.llm.neighbours import nearest_vectors
from orbitrec.llm.packing import Capacity, best_fit, pack, sequences, token_pieces
from orbitrec.llm.phrases import _covered, _windows, remove_repeated_passages
from orbitrec.llm.piece_ids import PieceEncoder, decode_pieces, encode_pieces
from orbitrec.llm.secret_spans import base62_checksum, find_secrets, mask_secrets, secret_spans
from orbitrec.llm.simhash import near_duplicates, near_links
from orbitrec.llm.token_files import TokenFile, read_token_files, write_token_files
from orbitrec.llm.token_ids import WordEncoder
from orbitrec.llm.words import Words, packed

SCHEMA = "doc_id bigint, text string, kept_text string, shard string"  # the last two clash with inner names
VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
needs_vocabularies = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")


def _vocabulary(name: str) -> str:
    return os.path.join(VOCABULARIES, name)


def _texts(seed: int, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    common = " ".join(rng.choice(words) for _ in range(20))
    texts: list[str | None] = [None, "", "  \n ", "one", "One", "x" * 3000]
    for _ in range(n):
        own = " ".join(rng.choice(words) for _ in range(rng.randint(1, 80)))
        texts += [own, rng.choice([own, own + " more", f"{own}\n{common} end", common])]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "other", "other") for i, t in enumerate(_texts(1))], SCHEMA)


def test_repeated_passages_match_brute_force(docs):
    seen, expected = {}, {}
    for i, text in enumerate(_texts(1)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone[k : k + 13] = [True] * 13
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = remove_repeated_passages(docs, shard_docs=16, carry=("shard",)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert any(n for _, n, _ in expected.values()) and {r.shard for r in found} == {"other"}


def test_id_ranges_are_even_for_distant_ids(spark):
    ids = [*range(-50, 50), *range(10**12, 10**12 + 100), 2**63 - 1]
    rows = spark.createDataFrame([(i, 900 if i == 7 else 1) for i in ids], "doc_id bigint, size int")
    starts = range_starts(rows, 10, "size", 100)
    found = [r.at for r in rows.orderBy("doc_id").select(range_number(starts).alias("at")).collect()]
    assert found == [bisect.bisect(starts, i) - 1 for i in ids]
    assert max(Counter(found).values()) <= 10 and len(starts) <= 24


def test_passages_and_neighbours_of_distant_ids(docs):
    far = docs.withColumn("doc_id", F.expr("if(doc_id < 60, doc_id, doc_id + 1000000000000000)"))
    near, moved = (
        {r.doc_id % 10**15: r.kept_text for r in remove_repeated_passages(d, shard_docs=16).collect()} for d in (docs, far)
    )
    assert near == moved
    after = {r.doc_id: r.after for r in with_next(far.select("doc_id"), {"after": "doc_id"}, block_rows=16).collect()}
    ids = sorted(after)
    assert len(ids) == len(near) and [after[i] for i in ids] == [ids[-1], *ids[:-1]]


def test_memory_for_passages_grows_with_the_words():
    # Made-up log lines: the same nine words between values that change.
    lines = " ".join(f"{i} is what the sensor at the gate has read" for i in range(5000))
    words = Words.of(pa.array([lines, lines]))
    _, keys, _ = _windows(words, 13)
    keys = np.unique(keys)
    marks = pa.table({"keys": [keys.tobytes()], "firsts": [packed(np.zeros(len(keys), np.int64))]})
    tracemalloc.start()
    gone = _covered(words, np.array([0, 1]), marks, 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not gone[: len(gone) // 2].any() and gone[len(gone) // 2 :].all()
    assert peak < 1000 * len(gone)


def test_tree_links_connect_all_near_fingerprints():
    rng = np.random.default_rng(4)
    points = rng.integers(0, 2**63, 800).astype(np.uint64)
    points = np.unique(np.concatenate([points, points[:200] ^ np.uint64(5), points[:90] ^ np.uint64(2**40 + 1)]))

    def groups(pairs):
        parent = {int(p): int(p) for p in points}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            a, b = sorted((root(int(a)), root(int(b))))
            parent[b] = a
        return {p: root(p) for p in parent}

    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 4
    assert groups(near_links(points, points, 4)) == groups(points[np.argwhere(near)])


def test_groups_stay_whole_when_looked_up_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("orbitrec.llm.simhash._BLOCK", 1)  # one query at a time
    chain = np.array([0xFFFFFF, 0x0, 0xFFF, 0xFF, 0xFFFF, 0xF, 0xFFFFF], np.uint64)
    links = spark.createDataFrame(near_links(chain, chain, 4).astype(np.int64).tolist(), "a bigint, b bigint")
    found = {(r["node"], r["component"]) for r in connected_components(links).collect()}
    assert found == {(int(x), 0) for x in chain}


def test_near_duplicates_link_equal_and_wordless_texts(docs):
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(found) == len(_texts(1))
    assert found[0].fingerprint == 0 and found[2].component_id == 0
    assert found[3].component_id == found[4].component_id == 3
    one = xxhash.xxh64_intdigest("one", 42)
    assert found[3].fingerprint % 2**64 == one


def test_components_of_a_long_path(spark):
    edges = spark.range(40).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 100L, 90L"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 90, 90: 90}


def test_secrets_match_plain_patterns_and_checksums(spark):
    rng = random.Random(5)
    parts = ["token", "TOKEN=", "passwd: ", "api_key", "AKIA", "ABCDEFGH12345678", "deadbeef01", "DEADBEEF", " "]
    parts += ["=", '"', "abc123", "İ", "ſecret=", "K", "/x.y", "secret='"]
    assign = re.compile(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    )
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(10))
        plain = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(find_secrets(text)) == sorted(plain)
    body = "a1B2c3D4e5" * 3
    good, bad = f"ghp_{body}{base62_checksum(body)}", f"ghp_{body}000000"
    rows = spark.createDataFrame([(1, f"x {good} y {bad}"), (2, None), (3, "")], "doc_id int, text string")
    assert [[s.kind for s in r.spans] for r in secret_spans(rows).orderBy("doc_id").collect()] == [["github"], [], []]
    assert [r.text for r in mask_secrets(rows).orderBy("doc_id").collect()] == [f"x [secret] y {bad}", None, ""]


@pytest.mark.parametrize("rule", ["residual", "dot"])
def test_packing_keeps_every_limit(rule):
    lengths = np.sort(np.random.default_rng(6).integers(1, 100, 500))[::-1]
    capacity = Capacity(tokens=100, documents=3, attention=6000, rule=rule)
    small = lengths[lengths**2 <= 6000]
    place, offset = best_fit(small, capacity)
    for s in np.unique(place):
        own, at = small[place == s], offset[place == s]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 6000
        assert (np.sort(at) == np.append(0, np.cumsum(own[np.argsort(at)]))[:-1]).all()
    with pytest.raises(ValueError, match="capacity"):
        best_fit(np.array([101]), capacity)


@needs_vocabularies
def test_packed_sequences_hold_all_ids(docs):
    encoder = WordEncoder(_vocabulary("word_bpe_49k.json"))
    placed = pack(token_pieces(docs, encoder, end_id=1, max_tokens=64), Capacity(tokens=64))
    total = placed.agg(F.sum("length")).first()[0]
    rows = sequences(docs, placed, encoder, end_id=1).collect()
    assert sum(len(r.ids) for r in rows) == total and max(len(r.ids) for r in rows) <= 64


@needs_vocabularies
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_whole_texts(name):
    from tokenizers import Tokenizer

    rng = random.Random(7)
    texts = ["".join(rng.choice(" \n\tab,.'sé́\x1c1$ ") for _ in range(25)) for _ in range(1500)]
    whole = Tokenizer.from_file(_vocabulary(name))
    ids, offsets = WordEncoder(_vocabulary(name)).encode(pa.array([None, "", *texts]))
    expected = [[], [], *(whole.encode(t, add_special_tokens=False).ids for t in texts)]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == expected


@needs_vocabularies
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_marks_and_lines_are_cut_from_words_as_in_the_library(name, monkeypatch):
    from tokenizers import Tokenizer

    # The lower-case form of the third text's last letter ends with an accent, which joins the comma.
    texts = ["a red, red! red;\nred***", "it's.\n\nred\n red", "b AL\u0130, red", "x red\n" + "red\n" * 3000]
    encoded, encode = [], WordEncoder._encode
    monkeypatch.setattr(WordEncoder, "_encode", lambda self, new: encoded.extend(new) or encode(self, new))
    whole = Tokenizer.from_file(_vocabulary(name))
    for text in texts:
        ids, _ = WordEncoder(_vocabulary(name)).encode(pa.array([text]))
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(encoded) == len(set(encoded)) and not {" red,", " red!", " red;\nred***"} & set(encoded)


@needs_vocabularies
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_tokens_as_in_the_library(name):
    from tokenizers import Tokenizer

    texts = ["a <|endoftext|> b", "plain", "", "<|EndOfText|>", "<|endoftext|><|endoftext|>", "last one"]
    ids, offsets = WordEncoder(_vocabulary(name), special_tokens=True).encode(pa.array(texts))
    plain = Tokenizer.from_file(_vocabulary(name))
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == expected


@needs_vocabularies
def test_sentencepiece_ids_equal_the_library_and_decode():
    import sentencepiece

    rng = random.Random(8)
    parts = ["the", "ing", " ", " ", "a", "ss", "\n", "é", "中", "  ", "00", "\U0001f600", "͸"]
    texts = ["", *("".join(rng.choice(parts) for _ in range(25)) for _ in range(1500))]
    path = _vocabulary("piece_bpe_32k.model")
    ids, offsets = PieceEncoder(path).encode(pa.array(texts))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == library.encode(texts)
    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
    assert PieceEncoder(path).decode(lists).to_pylist() == texts


@needs_vocabularies
def test_sentencepiece_ids_and_texts_from_one_pass_equal_those_of_two(spark):
    rows = [(1, "a  b\u4e2d c "), (2, None), (3, ""), (3, "\n x"), (None, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoder = PieceEncoder(_vocabulary("piece_bpe_32k.model"))
    once = encode_pieces(docs, encoder, decoded=True)
    twice = decode_pieces(encode_pieces(docs, encoder), encoder)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert sorted(map(str, once.select("decoded").toPandas()["decoded"])) == sorted(t or "" for _, t in rows)


@needs_vocabularies
def test_token_files_give_back_documents_and_notice_damage(docs, tmp_path):
    encoder = WordEncoder(_vocabulary("byte_bpe_50k.json"))
    manifest = write_token_files(docs, encoder, end_id=0, folder=f"file://{tmp_path}")
    found = read_token_files(manifest).orderBy("doc_id").collect()
    ids, offsets = encoder.encode(pa.array(_texts(1)))
    assert [r.n_tokens for r in found] == (np.diff(offsets) + 1).tolist()
    assert [r.start for r in found] == np.append(0, np.cumsum(np.diff(offsets) + 1))[:-1].tolist()
    path = manifest.first()["path"]
    file = TokenFile(path)
    last = len(file.doc_ids) - 1
    doc = int(file.doc_ids[last])
    assert next(file.read([last])).tolist() == [*ids[offsets[doc] : offsets[doc + 1]].tolist(), 0]
    file.entries = file.entries.copy()
    file.entries["check"][last] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        next(file.read([last]))


@needs_vocabularies
def test_language_model_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = train_language_model(docs.where(~held_out), vocabulary_pieces(_vocabulary("piece_bpe_32k.model")), 100)
    found = identify_language(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n == docs.where(held_out).count() and right > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 $$")], "doc_id int, text string")
    assert {(r.lang_pred, r.score) for r in identify_language(odd, model).collect()} == {("und", 0.0)}


def test_language_scores_add_up_all_ways_to_cut_a_word():
    pieces = ["a", "ab", "b", "ba", "bab", "\u2581a", "\u2581ab"]
    model = LanguageModel(["x", "y"], pieces, np.random.default_rng(3).random((len(pieces) + 1, 2)))

    def total(word, start):
        if start == len(word):
            return np.ones(2)
        ways = np.zeros(2)
        for end in range(start + 1, len(word) + 1):
            piece = ("" if start else "\u2581") + word[start:end]
            if piece not in pieces and end == start + 1:
                piece = word[start]
            if piece in pieces or end == start + 1:
                number = pieces.index(piece) + 1 if piece in pieces else 0
                ways = ways + model.weights[number] * total(word, end)
        return ways

    rng = random.Random(10)
    words = list({"".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(3000)})
    calls = Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    scores = model.word_scores(words)
    sys.setprofile(None)
    assert sum(calls.values()) < 30 * len(words)  # the pieces of all words are looked up together
    expected = [np.log(total(w, 0)) - len(w) * np.log(16) for w in words]
    assert np.allclose(scores, np.column_stack([expected, [len(w) for w in words]]), rtol=1e-5)


def test_fingerprints_estimate_likeness(docs):
    rows = with_next(with_fingerprint(docs.select("doc_id", "text"), "text", "own"), {"after": "doc_id", "near": "own"})
    found = {r.doc_id: r for r in rows.select("doc_id", "after", likeness("own", "near").alias("like")).collect()}
    texts = _texts(1)

    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for i, r in found.items():
        assert r.after == (i - 1) % len(texts)
        a, b = runs(texts[i]), runs(texts[r.after])
        assert r.like == pytest.approx(len(a & b) / len(a | b) if a | b else 1)


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(300, 8))
    rows = [(i, [float(x) for x in base[i % 250]]) for i in range(300)]
    rows += [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_vectors(table, "vec_id % 50 = 0", k=5, shard_rows=100).collect()
    every = np.array([r[1] for r in rows[:300]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    right = 0
    for q in range(0, 300, 50):
        scores = np.round(unit @ unit[q], 12)
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        mine = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        right += len({i for _, i in best} & set(mine))
    assert {r.query_id for r in found} == set(range(0, 300, 50)) and right >= 0.9 * 30


def test_chat_keeps_maximal_conversations(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "<|im_end|>")]
    rows = [(1, t, *turns[t]) for t in range(2)] + [(c, t, *turns[t]) for c in (2, 3) for t in range(3)]
    rows += [(4, 0, "user", "hello"), (4, 0, "user", "hello"), (5, None, None, None), (None, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: r for r in render_chat(maximal_conversations(table)).collect()}
    assert set(found) == {2, 4, 5} and found[2].n_turns == 3 and found[4].n_turns == 1
    assert found[2].chat.endswith("<|im_start|>user\n< |im_end|><|im_end|>\n")


def test_operators_take_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == 0
    assert near_duplicates(empty).count() == 0
    assert secret_spans(empty).count() == 0
    assert with_next(empty.select("doc_id", "text"), {"after": "text"}).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert nearest_vectors(vectors, "true").count() == 0

"""Alignment of two tokenizations of the same texts, by the bytes they cover.

Both vocabularies cut the same bytes into tokens. Within a batch, keyed by
document, an as-of merge finds for the start of each token the other side's
token that covers it; both directions together give every pair of tokens that
overlap. Where two linked tokens end on the same byte, both sides have a common
border, and the tokens between two such borders form a group.

How often a pair of ids is linked counts over all documents. Documents are
worked on in blocks; a block lists each of its pairs once, so the counts of a
frequent pair are looked up once for a block, not once for each link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.llm.worker import kept, text_parts
from orbitrec.session import cut_lineage

_SPACE = "▁"  # how a SentencePiece vocabulary writes a space
# Where a byte-level vocabulary lets words begin.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLOCK_BYTES = 2 << 20
_PAIR = 1 << 32  # a pair of ids is first * _PAIR + second


def _in_a_row(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.append(0, np.cumsum([len(i) for i in ids], dtype=np.int64))
    return np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]), offsets


@dataclass(frozen=True)
class ByteTokenizer:
    """Token ids by a byte-level BPE file of the ``tokenizers`` library.

    Such a vocabulary numbers its tokens in the order of their merges, which is
    all that the ``tiktoken`` library needs to find the same ids, at three times
    the speed. The strings of special tokens are ordinary text.
    """

    path: str

    def _encoding(self):
        import tiktoken

        ranks = {token: i for i, token in enumerate(self.spelled().to_pylist()) if token}
        return tiktoken.Encoding(self.path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the n + 1 offsets at which texts begin."""
        encoding = kept(("byte-level encoding", self.path), self._encoding)
        return _in_a_row([encoding.encode_ordinary(t) for t in texts.to_pylist()])

    def spelled(self) -> pa.Array:
        """The bytes of every token, by id; none for special tokens."""
        from tokenizers import Tokenizer

        # Byte-level vocabularies write printable bytes as themselves and the
        # others, in order, as the characters from 256 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        others = sorted(set(range(256)) - set(plain))
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        tokenizer = Tokenizer.from_file(self.path)
        special = tokenizer.get_added_tokens_decoder()
        found = [b""] * tokenizer.get_vocab_size()
        for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
            if not i in special:
                found[i] = bytes(byte_of[c] for c in token)
        return pa.array(found, pa.binary())


@dataclass(frozen=True)
class PieceTokenizer:
    """Token ids by a SentencePiece BPE model that puts a space before every text."""

    path: str

    def _model(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=self.path)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the n + 1 offsets at which texts begin.

        The texts begin with a space, which the library is left to put there.
        """
        model = kept(("piece model", self.path), self._model)
        return _in_a_row(model.encode([t[1:] for t in texts.to_pylist()], num_threads=1))

    def spelled(self) -> pa.Array:
        """The bytes of every piece, by id."""
        model = kept(("piece model", self.path), self._model)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return pa.array(
            [
                bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode()
                for i, p in enumerate(pieces)
            ],
            pa.binary(),
        )


@dataclass
class Tokens:
    """The tokens of several texts in a row, with the bytes they cover.

    Bytes are counted through all texts, so a later text has larger places.
    """

    ids: np.ndarray
    offsets: np.ndarray  # where each text's tokens begin
    ends: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> Tokens:
        return cls(ids, offsets, np.cumsum(sizes[ids]))

    def frame(self, name: str) -> pd.DataFrame:
        """``document, start`` of every token, and its place among them as ``name``."""
        documents = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        starts = np.append(0, self.ends[:-1])[: len(self.ends)]
        return pd.DataFrame({"document": documents, "start": starts, name: np.arange(len(self.ids))})


def overlaps(a: Tokens, b: Tokens) -> pd.DataFrame:
    """``document, a, b`` for every two tokens that share a byte, once each."""
    left, right = a.frame("a"), b.frame("b")
    covered = pd.merge_asof(left, right, on="start", by="document")
    covering = pd.merge_asof(right, left, on="start", by="document")
    # Tokens that start together were found from both sides.
    both = left["start"].to_numpy()[covering["a"]] == covering["start"]
    return pd.concat([covered, covering[~both]], ignore_index=True)[["document", "a", "b"]]


def _group_texts(a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, given which tokens are the last of a group."""
    begin_b, end_a = np.append(0, np.flatnonzero(last_b) + 1), np.flatnonzero(last_a) + 1
    place_a = np.arange(len(a.ids)) + begin_b[np.cumsum(last_a) - last_a]
    place_b = np.arange(len(b.ids)) + end_a[np.cumsum(last_b) - last_b]
    marks = np.empty(len(a.ids) + len(b.ids), np.int64)
    marks[place_a] = 3 * a.ids.astype(np.int64) + last_a
    marks[place_b] = 3 * b.ids.astype(np.int64) + 2 * last_b
    codes, used = pd.factorize(marks)
    words = pa.array([f"{m // 3}{',|;'[m % 3]}" for m in used.tolist()], pa.string()).take(pa.array(codes))
    lists = pa.ListArray.from_arrays(pa.array((a.offsets + b.offsets).astype(np.int32)), words)
    return [t[:-1] for t in pc.binary_join(lists, "").to_pylist()]


@dataclass(frozen=True)
class Aligner:
    """Aligns the ids of two tokenizers over blocks of documents."""

    first: ByteTokenizer | PieceTokenizer
    second: ByteTokenizer | PieceTokenizer

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Columns for each text, and ``pairs``, the linked ids of them all, with the first.

        A text that either side doesn't give back byte for byte has no tokens.
        """
        texts = pc.fill_null(texts, "")
        spaced = pc.binary_join_element_wise(" ", texts, "")
        fits = pc.greater(pc.binary_length(texts), 0)
        coded = []
        for side in (self.first, self.second):
            spelled = kept(("bytes of tokens", type(side).__name__, side.path), side.spelled)
            ids, offsets = side.encode(spaced)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spelled.take(pa.array(ids)))
            fits = pc.and_(fits, pc.equal(pc.binary_join(lists, b""), spaced.cast(pa.binary())))
            coded.append((ids, offsets, pc.binary_length(spelled).to_numpy()))
        keep = fits.to_numpy(zero_copy_only=False)
        a, b = (self._only(keep, *side) for side in coded)
        links = overlaps(a, b)
        at_a, at_b = links["a"].to_numpy(), links["b"].to_numpy()
        document = links["document"].to_numpy()
        closing = a.ends[at_a] == b.ends[at_b]
        last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        last_a[at_a[closing]] = last_b[at_b[closing]] = 1
        order = np.argsort(document, kind="stable")
        codes, pairs = pd.factorize(a.ids[at_a].astype(np.int64) * _PAIR + b.ids[at_b])
        times = np.bincount(codes, minlength=len(pairs))
        bounds = np.append(0, np.cumsum(np.bincount(document, minlength=len(keep))))
        listed = [list(zip(pairs.tolist(), times.tolist(), strict=True))] + [None] * (len(keep) - 1)
        return {
            "n_a": pa.array(np.diff(a.offsets), pa.int64()),
            "n_b": pa.array(np.diff(b.offsets), pa.int64()),
            "n_groups": pa.array(np.bincount(document[closing], minlength=len(keep)), pa.int64()),
            "n_links": pa.array(np.diff(bounds), pa.int64()),
            "groups": pa.array(_group_texts(a, b, last_a, last_b), pa.string()),
            "links": pa.ListArray.from_arrays(
                pa.array(bounds.astype(np.int32)), pa.array(codes[order].astype(np.int32))
            ),
            "pairs": pa.array(listed, _PAIRS),
        }

    @staticmethod
    def _only(keep: np.ndarray, ids: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> Tokens:
        counts = np.diff(offsets)
        return Tokens.of(ids[np.repeat(keep, counts)], np.append(0, np.cumsum(counts * keep)), sizes)


_PAIRS = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))


def align_documents(docs: DataFrame, aligner: Aligner, digest: bool = False) -> DataFrame:
    """Align the two tokenizations of every row of ``docs (doc_id, text)``.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``: the
    numbers of tokens, of groups between common borders and of overlapping pairs;
    how many of those pairs are as frequent, over all documents, as any pair with
    the same second id; the sum of the pairs' frequencies; and the groups as
    ``a1,a2|b1;a3|b2,b3``, or with ``digest`` their SHA-256, which takes less room
    (empty without groups). A text that is null or empty, or that a tokenizer
    doesn't give back byte for byte, has none of these.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_parts(batch, _BLOCK_BYTES) if batch.num_rows else ():
                found = aligner.align(part.column(1))
                if digest:
                    hashed = [g and hashlib.sha256(g.encode()).hexdigest() for g in found["groups"].to_pylist()]
                    found["groups"] = pa.array(hashed, pa.string())
                found = {"doc_id": part.column(0), "block": pa.array([block] * part.num_rows, pa.int64()), **found}
                yield pa.RecordBatch.from_pydict(found)
                block += 1

    # Written once: the pairs are counted from the table that the links point into.
    stored = cut_lineage(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(
            run,
            "doc_id bigint, block bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
            "links array<int>, pairs array<struct<pair: bigint, times: bigint>>",
        ),
        "aligned",
    )
    listed = stored.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "listed"))
    listed = listed.select("block", "place", "listed.*")
    counts = cut_lineage(listed.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    second = (F.col("pair") % _PAIR).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))
    valued = counts.withColumn("second", second).join(highest, "second")
    looked_up = listed.join(valued, "pair").selectExpr(
        "block as in_block", "place", "count", "count = highest as best"
    )

    def score(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        count, best = np.zeros(pairs.num_rows + 1, np.int64), np.zeros(pairs.num_rows + 1, np.int64)
        place = pairs["place"].to_numpy()
        count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        links = documents["links"].combine_chunks()
        codes, bounds = links.flatten().to_numpy(), np.append(0, np.cumsum(pc.list_value_length(links).to_numpy()))
        sums = [np.diff(np.append(0, np.cumsum(values[codes]))[bounds]) for values in (best, count)]
        columns = [documents[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
        return pa.table([*columns, *map(pa.array, sums), documents["groups"]], names)

    return (
        stored.drop("pairs")
        .groupBy("block")
        .cogroup(looked_up.groupBy("in_block"))
        .applyInArrow(
            score,
            "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
            "groups string",
        )
    )

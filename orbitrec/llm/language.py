"""Language of a text from piece probabilities, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word can be cut into pieces in many ways; a forward pass adds up the
probability of all of them, and a text's score is the product over its words.
Training finds the piece probabilities by expectation-maximisation over the
same segmentations.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitrec.llm.words import Words
from orbitrec.llm.worker import WORDS, kept, map_batches, text_parts

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_START = "▁"  # how the vocabulary marks the beginning of a word
_LONGEST = 40  # letters segmented as one; a longer run of letters is scored in such parts
_SCALE = 16.0  # per letter, so that products stay within floating-point range
_WORDS_AT_ONCE = 5_000
_LETTER = 1 << 21  # more than any letter's code point


def vocabulary_pieces(model_file: str) -> list[str]:
    """Lower-case pieces of letters in a SentencePiece vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if (body := p.removeprefix(_START)).isalpha() and len(body) <= _LONGEST)


def _parts(word: str) -> list[str]:
    word = word.lower()
    runs = (word,) if word.isalpha() else _LETTERS.findall(word)
    return [r[i : i + _LONGEST] for r in runs for i in range(0, len(r), _LONGEST)]


class _Prefixes:
    """The beginnings of all pieces, each found from the one that is a letter shorter.

    Number 0 is the empty beginning. ``piece`` has the number of the piece that a
    beginning is, or -1.
    """

    def __init__(self, pieces: list[str]) -> None:
        found: dict[int, int] = {}
        ends = {}
        for number, piece in enumerate(pieces, 1):
            at = 0
            for letter in piece:
                at = found.setdefault(at * _LETTER + ord(letter), len(found) + 1)
            ends[at] = number
        self._longer = pd.Index(np.fromiter(found, np.int64, len(found)))
        self.piece = np.full(len(found) + 1, -1)
        self.piece[list(ends)] = list(ends.values())
        self.word_start = found.get(ord(_START), -1)

    def longer(self, prefixes: np.ndarray | int, letters: np.ndarray) -> np.ndarray:
        """Each beginning with one more letter, or 0 if no piece begins so."""
        return self._longer.get_indexer(prefixes * _LETTER + letters) + 1


@dataclass
class _Lattice:
    """All pieces in some words, as edges between letter positions, by their ends."""

    edges: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # per end: word, start, piece
    lengths: np.ndarray

    @classmethod
    def of(cls, words: list[str], prefixes: _Prefixes) -> _Lattice:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        start = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        # From every letter on, all beginnings of pieces grow together, a letter at a time.
        at, size, rows = np.arange(len(letters)), 0, []
        prefix = np.where(start == 0, prefixes.word_start, 0)
        while len(at):
            prefix = prefixes.longer(prefix, letters[at + size])
            piece = prefixes.piece[prefix]
            size += 1
            if size == 1:  # a letter by itself is always possible
                alone = np.flatnonzero(piece < 0)
                piece[alone] = np.maximum(prefixes.piece[prefixes.longer(0, letters[alone])], 0)
            some = np.flatnonzero(piece >= 0)
            of = at[some]
            rows.append((((start[of] + size) * len(words) + word[of]) * _LONGEST + start[of]) << 32 | piece[some])
            more = np.flatnonzero((prefix > 0) & (start[at] + size < lengths[word[at]]))
            at, prefix = at[more], prefix[more]
        # One number for each edge, so that sorting puts them by end, word and start.
        table = np.sort(np.concatenate([np.empty(0, np.int64), *rows]))
        place, piece = table >> 32, table & (2**32 - 1)
        place, start = np.divmod(place, _LONGEST)
        end, word = np.divmod(place, max(1, len(words)))
        cuts = np.searchsorted(end, np.arange(1, lengths.max(initial=0) + 2))
        edges = [(word[a:b], start[a:b], piece[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return cls(edges, lengths)

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Probability of each word's first letters, over all ways to cut them."""
        total = np.zeros((len(self.edges) + 1, len(self.lengths), weights.shape[1]))
        total[0] = 1
        for end, (word, start, piece) in enumerate(self.edges, 1):
            if len(word):
                first = np.flatnonzero(np.diff(word, prepend=-1))
                total[end, word[first]] = np.add.reduceat(total[start, word] * weights[piece], first)
        return total

    def piece_counts(self, weights: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece when the words occur ``times`` times."""
        before, counts = self.forward(weights), np.zeros_like(weights)
        after, every = np.zeros_like(before), np.arange(len(self.lengths))
        whole = before[self.lengths, every]
        after[self.lengths, every] = times / whole
        for end in range(len(self.edges), 0, -1):
            word, start, piece = self.edges[end - 1]
            passed = weights[piece] * after[end, word]
            np.add.at(after, (start, word), passed)
            np.add.at(counts, piece, passed * before[start, word])
        return counts


@dataclass
class LanguageModel:
    """Piece probabilities: a row for each piece and one, the first, for unknown letters."""

    languages: list[str]
    pieces: list[str]
    weights: np.ndarray  # probability times _SCALE for each letter
    max_words: int = 300_000
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word by language, and its number of letters last."""
        prefixes = kept(("language pieces",), lambda: _Prefixes(self.pieces), self.name)
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        for i in range(0, len(words), _WORDS_AT_ONCE):
            parts = [(k, p) for k, w in enumerate(words[i : i + _WORDS_AT_ONCE], i) for p in _parts(w)]
            if parts:
                of, text = np.array([k for k, _ in parts]), {p: None for _, p in parts}
                lattice = _Lattice.of(list(text), prefixes)
                whole = lattice.forward(self.weights)[lattice.lengths, np.arange(len(text))]
                logs = np.log(whole) - lattice.lengths[:, None] * np.log(_SCALE)
                place = dict(zip(text, range(len(text)), strict=True))
                rows = np.column_stack([logs, lattice.lengths])[[place[p] for _, p in parts]]
                first = np.flatnonzero(np.diff(of, prepend=-1))
                out[of[first]] = np.add.reduceat(rows, first)
        return out

    def text_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Share of each language in the total probability of each text, and its letters."""
        words = Words.of(texts)
        known: dict[str, bytes] = kept(WORDS, dict, f"scores {self.name}")
        new = [w for w in words.values if w not in known]
        rows = dict(zip(new, map(bytes, self.word_scores(new)), strict=True))
        table = b"".join([known[w] if w in known else rows[w] for w in words.values])
        if len(known) + len(new) <= self.max_words:
            known.update(rows)
        table = np.frombuffer(table, np.float32).reshape(len(words.values), len(self.languages) + 1)
        sums = np.zeros((len(words.codes) + 1, table.shape[1]))
        np.cumsum(table[words.codes], axis=0, dtype=float, out=sums[1:])
        sums = np.diff(sums[words.starts], axis=0)
        share = np.exp(sums[:, :-1] - sums[:, :-1].max(axis=1, keepdims=True, initial=-np.inf))
        return share / share.sum(axis=1, keepdims=True), sums[:, -1]


def train_language_model(
    labelled: DataFrame, pieces: list[str], documents_per_language: int = 300, rounds: int = 4
) -> LanguageModel:
    """Learn piece probabilities from ``labelled (doc_id, text, lang)``.

    Rows without a language or text are left out. At most
    ``documents_per_language`` whole documents of each language are used, chosen
    by a hash of ``doc_id``, so that the work doesn't grow with the table. Raises
    ``ValueError`` if nothing is labelled.
    """
    rows = labelled.where("lang is not null and text is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = rows.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= documents_per_language)
    # Bounded by the sample size, whatever the table's.
    sample = rows.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        languages = sorted(table["lang"].unique())
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(table["lang"], table["text"], strict=True):
            for part in _parts(text):
                if part not in counts:
                    counts[part] = np.zeros(len(languages))
                counts[part][languages.index(lang)] += 1
        words = list(counts)
        prefixes = _Prefixes(pieces)
        scale = np.array([_SCALE, *(_SCALE ** len(p.removeprefix(_START)) for p in pieces)])[:, None]
        share = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
        lattices = [
            (_Lattice.of(words[i : i + _WORDS_AT_ONCE], prefixes), i)
            for i in range(0, len(words), _WORDS_AT_ONCE)
        ]
        for _ in range(rounds):
            uses = np.zeros_like(share)
            for lattice, i in lattices:
                times = np.array([counts[w] for w in words[i : i + _WORDS_AT_ONCE]])
                uses += lattice.piece_counts(share * scale, times)
            # What a language lacks, it gets from all languages together, and at least a little.
            common = (uses.sum(axis=1, keepdims=True) + 0.1) / (uses.sum() + 0.1 * len(uses))
            share = 0.98 * uses / np.maximum(uses.sum(axis=0), 1) + 0.01 * common + 0.01 / len(uses)
        return pd.DataFrame({"lang": languages, "weights": list((share * scale).T)})

    models = (
        sample.withColumn("model", F.lit(0))
        .groupBy("model")
        .applyInPandas(fit, "lang string, weights array<double>")
        .collect()
    )
    models.sort(key=lambda m: m["lang"])
    if not models:
        raise ValueError("no labelled text to learn from")
    return LanguageModel([m["lang"] for m in models], pieces, np.array([m["weights"] for m in models]).T.copy())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text alone.

    ``score`` is the language's share of the text's total probability. A text
    that is null or has no letter gets ``und`` and score 0; of equally likely
    languages the first in the alphabet wins.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        share, letters = model.text_scores(batch.column(1))
        best, some = share.argmax(axis=1), letters > 0
        names = np.where(some, np.array(model.languages, object)[best], UNDETERMINED)
        score = np.where(some, share[np.arange(len(best)), best], 0.0)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
        )

    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text")),
        run,
        "doc_id bigint, lang_pred string, score double",
        text_parts,
    )


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is in some language.

    Left out are texts that are null or have no letter, and those for which no
    language reaches ``least_score``.
    """
    at = docs.columns.index("text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        share, letters = model.text_scores(batch.column(at))
        return batch.filter(pa.array((letters > 0) & (share.max(axis=1) >= least_score)))

    return map_batches(docs, run, docs.schema, text_parts)

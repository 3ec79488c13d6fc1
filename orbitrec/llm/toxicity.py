"""Toxicity of whole texts, by a weighted grammar over their clauses.

Small transducers read the kinds of words in a clause: one cancels insults that
a negation comes before, one gives those in reported speech less weight, and one
gives insults and threats their full weight only with somebody as their target.
Composed, they are a single table, which runs over the clauses that hold an
insult or a threat. A text's score follows from its clauses, not from single words.

Which beginnings of words are insults, and how heavy, is learned from labelled
documents, so the grammar also serves languages that it has no word lists for.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.llm.words import Words, mixed, run_hashes
from orbitrec.llm.worker import map_batches, text_parts
from orbitrec.session import cut_lineage, remove_own_folder, written_path

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)

# Words of English, German, Spanish and French that the grammar knows beforehand.
KNOWN_WORDS = {
    THREAT: "kill murder strangle stab töten umbringen erwürgen matar asesinar tuer assassiner étrangler",
    TARGET: "you your yourself he she they du dich dir ihr euch sie tú ti usted ustedes toi vous ils",
    NEGATION: "not never no isn't aren't don't nicht kein keine nie nunca tampoco pas jamais",
    REPORT: "said says wrote writes quoted called sagte schrieb nannte dijo escribió llamó dit écrit appelé",
}

_MARKS = tuple(".,;:!?…")  # they end a clause
_CLAUSE_WORDS = 32  # a clause without a mark at its end is cut after so many words
_SPREAD = 0x9E3779B97F4A7C15 // 4
_LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_STEMS = range(4, 11)  # lengths of the beginnings that can be learned; shorter words count whole


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer over kinds of words, as tables by state and kind."""

    to: np.ndarray  # the next state
    writes: np.ndarray  # the kind written in place of the one read
    weight: np.ndarray

    @classmethod
    def of(cls, states: int, arcs: Callable[[int, int], tuple[int, int, float]]) -> Transducer:
        """``arcs(state, kind)`` gives the next state, the kind to write and its weight."""
        rows = np.array([[arcs(s, k) for k in range(END + 1)] for s in range(states)], float)
        return cls(rows[..., 0].astype(int), rows[..., 1].astype(int), rows[..., 2])

    def then(self, other: Transducer) -> Transducer:
        """The transducer that hands what this one writes to ``other``."""
        states = len(other.to)
        second = np.tile(np.arange(states), len(self.to))[:, None]
        first = np.repeat(np.arange(len(self.to)), states)
        written = self.writes[first]
        return Transducer(
            self.to[first] * states + other.to[second, written],
            other.writes[second, written],
            self.weight[first] * other.weight[second, written],
        )


def negation(scope: int = 3) -> Transducer:
    """Takes insults and threats for other words up to ``scope`` words after a negation."""

    def arcs(left: int, kind: int) -> tuple[int, int, float]:
        after = scope if kind == NEGATION else 0 if kind == END else max(0, left - 1)
        return after, OTHER if left and kind in (INSULT, THREAT) else kind, 1.0

    return Transducer.of(scope + 1, arcs)


def reported_speech(weight: float = 0.3) -> Transducer:
    """Gives insults and threats less weight after a word of reporting in their clause."""

    def arcs(reported: int, kind: int) -> tuple[int, int, float]:
        after = 0 if kind == END else int(reported or kind == REPORT)
        return after, kind, weight if reported and kind in (INSULT, THREAT, TARGET) else 1.0

    return Transducer.of(2, arcs)


def aimed(alone: float = 1.0, aimed_at: float = 1.5, threat_alone: float = 0.2) -> Transducer:
    """Weighs insults and threats by whether their clause has a target, before or after them.

    A target that comes after is written as an insult or threat of its own, with
    the weight that was missing.
    """
    nobody, somebody, insulted, threatened = range(4)
    missing = {insulted: (INSULT, aimed_at - alone), threatened: (THREAT, aimed_at - threat_alone)}

    def arcs(state: int, kind: int) -> tuple[int, int, float]:
        if kind == END:
            return nobody, kind, 1.0
        if kind == TARGET:
            return somebody, *missing.get(state, (kind, 1.0))
        if kind in (INSULT, THREAT):
            if state == somebody:
                return state, kind, aimed_at
            return (insulted, kind, alone) if kind == INSULT else (threatened, kind, threat_alone)
        return state, kind, 1.0

    return Transducer.of(4, arcs)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insults by how words begin, a grammar, and what clauses say of a text."""

    stems: dict[str, float]
    grammar: Transducer
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def _kinds(self, values: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Kind and weight of each word, and whether a clause ends with it."""
        listed = {w: kind for kind, words in KNOWN_WORDS.items() for w in words.split()}
        threat = max(self.stems.values(), default=1.0)
        kinds, weights = np.zeros(len(values), np.int8), np.ones(len(values))
        for i, value in enumerate(values):
            found = _LETTERS.search(value.lower())
            if found:
                word = found.group()
                kinds[i] = listed.get(word, OTHER)
                if kinds[i] == THREAT:
                    weights[i] = threat
                elif kinds[i] == OTHER:
                    heaviest = max((self.stems.get(s, 0.0) for s in _beginnings(word)), default=0.0)
                    if heaviest:
                        kinds[i], weights[i] = INSULT, heaviest
        ends = np.fromiter((v.endswith(_MARKS) for v in values), bool, len(values))
        return kinds, weights, ends

    def clauses(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, text and score of every clause with an insult or a threat."""
        kinds, weights, ends = self._kinds(words.values)
        n = len(words.codes)
        first = np.zeros(n + 1, bool)
        first[words.starts] = True
        first[1:] |= np.append(ends[words.codes], True)[:n]
        starts = np.flatnonzero(first)
        hits = np.flatnonzero(np.isin(kinds, (INSULT, THREAT))[words.codes])
        of = np.searchsorted(starts, hits, "right") - 1
        begin = np.unique(starts[of] + (hits - starts[of]) // _CLAUSE_WORDS * _CLAUSE_WORDS)
        end = np.minimum(begin + _CLAUSE_WORDS, starts[np.searchsorted(starts, begin, "right")]) if len(begin) else begin
        state, score = np.zeros(len(begin), int), np.zeros(len(begin))
        for step in range(_CLAUSE_WORDS):
            live = np.flatnonzero(begin + step < end)
            code = words.codes[begin[live] + step]
            kind, at = kinds[code], state[live]
            counts = np.isin(self.grammar.writes[at, kind], (INSULT, THREAT))
            score[live] += counts * self.grammar.weight[at, kind] * weights[code]
            state[live] = self.grammar.to[at, kind]
        return begin, np.searchsorted(words.starts, begin, "right") - 1, score

    def measures(self, texts: pa.Array) -> np.ndarray:
        """What the score of a text depends on: a row of numbers for each text."""
        words = Words.of(texts)
        _, text, score = self.clauses(words)
        total = np.bincount(text, score, len(texts))
        length = np.diff(words.starts)
        return np.column_stack([np.ones(len(texts)), np.log1p(total), np.log1p(length), 100 * total / (length + 50)])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        return _logistic(self.measures(texts) @ np.array(self.coefficients))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _beginnings(word: str) -> list[str]:
    return [word[:k] for k in _STEMS if k <= len(word)] or [word]


def _fitted(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Coefficients of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = _logistic(x @ w)
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return tuple(w.tolist())


def _without_copies(labelled: DataFrame) -> DataFrame:
    """``text, toxic`` with one of each set of near copies, whose words would count many times.

    Two texts are taken for copies if the least hash of their four-word runs is
    the same, for one of three orders of the hashes.
    """
    orders = [np.uint64(k * _SPREAD) for k in (0, 1, 2)]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch.column(0))
        # Three words of padding, so that every word begins a run.
        runs = run_hashes(np.append(words.hashes(), np.zeros(3, np.uint64)), 4)
        spans = [(a, max(b - 3, a + 1)) for a, b in zip(words.starts[:-1], words.starts[1:], strict=True)]
        least = [[mixed(runs[a:b] ^ k).min(initial=2**64 - 1) for a, b in spans] for k in orders]
        hashes = [pa.array(np.array(values, np.uint64).astype(np.int64)) for values in least]
        return pa.RecordBatch.from_arrays([*batch.columns, *hashes], ["text", "toxic", "h0", "h1", "h2"])

    hashed = map_batches(
        labelled.select("text", "toxic"), run, "text string, toxic int, h0 bigint, h1 bigint, h2 bigint", text_parts
    )
    for name in ("h0", "h1", "h2"):
        hashed = hashed.dropDuplicates([name])
    return hashed.select("text", "toxic")


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, most_documents: int = 20_000, most_stems: int = 2_000, evidence: float = 14.0
) -> ToxicityModel:
    """Learn from the texts of ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Uses about ``most_documents`` labelled documents, chosen by a hash of their id,
    so that the work doesn't grow with the tables; rows without a text or label
    are left out. A beginning of words is an insult if toxic documents have it
    more often than others; its weight is the logarithm of how much more, and
    weight times uses must reach ``evidence``. Without labelled documents, every
    text scores 0.5.
    """
    spark = docs.sparkSession
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The chosen ids are few, whatever the size of the tables.
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = cut_lineage(_without_copies(sample.select("text", F.col("toxic").cast("int").alias("toxic"))), "labelled")

    def stems(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, toxic = Words.of(batch.column(0)), batch.column(1).to_numpy()
        # A word counts once for each document.
        uses = np.unique(words.owner() * len(words.values) + words.codes)
        owner, code = np.divmod(uses, max(1, len(words.values)))
        counts = np.zeros((len(words.values), 2), int)
        np.add.at(counts, (code, toxic[owner]), 1)
        found: dict[str, np.ndarray] = {}
        for value, count in zip(words.values, counts, strict=True):
            letters = _LETTERS.search(value.lower())
            for stem in ["", *(_beginnings(letters.group()) if letters else ())]:
                found[stem] = found[stem] + count if stem in found else count
        table = np.array(list(found.values())).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found)), pa.array(table[:, 1]), pa.array(table[:, 0])], ["stem", "toxic", "clean"]
        )

    counted = map_batches(sample, stems, "stem string, toxic bigint, clean bigint", text_parts)
    counted = cut_lineage(counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "stems")
    every = counted.where("stem = ''").first()
    more = f"ln((toxic + 0.5) / {every['toxic'] + 1 if every else 1}D * {every['clean'] + 1 if every else 1}D / (clean + 2))"
    heavy = counted.where("stem != ''").selectExpr("stem", f"{more} as weight", "toxic")
    heavy = heavy.where(F.col("weight") * F.col("toxic") >= evidence).where("weight > 1")
    best = heavy.orderBy(F.desc(F.col("weight") * F.col("toxic")), "stem").limit(most_stems).collect()
    grammar = negation().then(reported_speech()).then(aimed())
    model = ToxicityModel({r["stem"]: r["weight"] for r in best}, grammar)

    def measured(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = model.measures(batch.column(0))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([lists, batch.column(1)], ["x", "toxic"])

    rows = map_batches(sample, measured, "x array<double>, toxic int", text_parts).collect()
    for table in (sample, counted):
        remove_own_folder(spark, written_path(table))
    if not rows:
        return model
    fitted = _fitted(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return ToxicityModel(model.stems, grammar, fitted)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, clauses`` for every row of ``docs (doc_id, text)``.

    ``score`` says from 0 to 1 how likely the whole text is toxic; ``clauses``
    counts those that hold an insult or threat which the grammar lets count. A
    null text is an empty one, which scores like any text without such clauses.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column(1), "")
        _, text, score = model.clauses(Words.of(texts))
        clauses = np.bincount(text[score > 0], minlength=len(texts))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(model.scores(texts)), pa.array(clauses)], ["doc_id", "score", "clauses"]
        )

    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text")),
        run,
        "doc_id bigint, score double, clauses bigint",
        text_parts,
    )

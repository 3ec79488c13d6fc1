"""SentencePiece ids of whole texts by suffix-array matching, and texts from ids.

The distinct words of a batch are laid end to end and indexed by a suffix array.
A binary search for every piece of the vocabulary gives the range of suffixes
that begin with it, which is to say all its occurrences: edges from one letter
position to another. Sorted by position, the edges are relaxed from left to
right. Byte-pair merging cuts each beginning of a word in exactly one way, and
an edge continues it only if merging would leave the border to the piece before
it alone; so the path that remains is the library's own segmentation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.llm.worker import WORDS, gathered, kept, map_batches, text_parts

_SPACE = "▁"
_NEVER = np.int64(2**40)
_LETTERS_AT_ONCE = 400_000
# No piece has a space after another character, so texts fall apart there.
_WORD = re.compile(r" *[^ ]+| +")


@dataclass
class Vocabulary:
    """A SentencePiece BPE vocabulary as arrays, padded with -1 beyond each piece."""

    spelled: pa.Array  # the bytes that each id stands for
    letters: np.ndarray  # code points of the ordinary pieces, sorted
    ids: np.ndarray
    lengths: np.ndarray
    rank: np.ndarray  # when merging makes a piece, by id; -1 for single letters
    halves: np.ndarray  # the two ids that merging makes a piece of
    pairs: np.ndarray  # left * size + right of every two pieces that make up a third, sorted
    made: np.ndarray  # the rank of that third piece
    unknown: int  # stands for a letter that has no piece
    bytes_from: int  # id of the byte 0

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        index = {p: i for i, p in enumerate(pieces) if not special[i]}
        scores = np.array([model.get_score(i) for i in range(size)])
        rank = np.append(np.unique(-scores, return_inverse=True)[1], -1)
        rank[[i for p, i in index.items() if len(p) == 1]] = -1
        halves, pairs = np.full((size + 1, 2), -1), []
        for piece, i in index.items():
            ways = [(index.get(piece[:k]), index.get(piece[k:])) for k in range(1, len(piece))]
            ways = [(a, b) for a, b in ways if a is not None and b is not None]
            pairs += [(a * (size + 1) + b, rank[i]) for a, b in ways]
            if ways:
                halves[i] = _last_merge(piece, index, rank)
        pairs.sort()
        width = max(map(len, index))
        order = sorted(index)
        letters = np.full((len(order), width), -1, np.int64)
        for row, piece in enumerate(order):
            letters[row, : len(piece)] = list(map(ord, piece))
        first = next(i for i in range(size) if model.is_byte(i))
        spelled = [p.replace(_SPACE, " ").encode() for p in pieces]
        spelled[first : first + 256] = [bytes([b]) for b in range(256)]
        return cls(
            pa.array(spelled, pa.binary()),
            letters,
            np.array([index[p] for p in order]),
            np.array([len(p) for p in order]),
            rank,
            halves,
            np.array([p for p, _ in pairs]),
            np.array([r for _, r in pairs]),
            size,
            first,
        )

    def meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging ever leaves these two pieces side by side.

        Takes the merges that made the two back, the latest first. The border
        would have gone if what stood at it could merge before that.
        """
        left, right, ok = left.copy(), right.copy(), np.ones(len(left), bool)
        limit, todo = np.full(len(left), _NEVER), np.arange(len(left))
        while len(todo):
            a, b = left[todo], right[todo]
            key = a * (self.unknown + 1) + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            made = np.where(self.pairs[at] == key, self.made[at], _NEVER)
            ok[todo] = made >= limit[todo]
            ok[todo[made == _NEVER]] = True
            undo_left = self.rank[a] > self.rank[b]  # of equal merges the left one came first
            latest = np.maximum(self.rank[a], self.rank[b])
            limit[todo] = np.where(undo_left, latest, latest + 1)
            left[todo] = np.where(undo_left, self.halves[a, 1], a)
            right[todo] = np.where(undo_left, b, self.halves[b, 0])
            todo = todo[ok[todo] & (latest >= 0)]
            todo = todo[(left[todo] >= 0) & (right[todo] >= 0)]
        return ok

    def split(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word, in which spaces are written as in the vocabulary."""
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        starts = np.append(0, ends[:-1])
        start_of = np.repeat(starts, ends - starts)
        end_of = np.repeat(ends, ends - starts)
        begin, piece, length = self._edges(text)
        inside = begin + length <= end_of[begin]
        begin, piece, length = begin[inside], piece[inside], length[inside]
        known = np.zeros(len(text), bool)
        known[begin[length == 1]] = True
        begin = np.append(begin, np.flatnonzero(~known))
        piece = np.append(piece, np.full(len(begin) - len(piece), self.unknown))
        length = np.append(length, np.ones(len(begin) - len(length), np.int64))
        # Relax by distance from the word's start, all words in step.
        reach = begin + length - start_of[begin]
        order = np.argsort(reach, kind="stable")
        begin, piece, length, reach = begin[order], piece[order], length[order], reach[order]
        last, back = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, np.int64)
        cuts = np.searchsorted(reach, np.arange(1, reach.max(initial=0) + 2))
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            b, p, n = begin[i:j], piece[i:j], length[i:j]
            first = b == start_of[b]
            ok = first.copy()
            ok[~first] = self.meet(last[b[~first] - 1], p[~first])
            last[b[ok] + n[ok] - 1], back[b[ok] + n[ok] - 1] = p[ok], n[ok]
        # Walk back from the ends of all words in step.
        parts, at, word = [], ends - 1, np.arange(len(words))
        while len(at):
            parts.append((word, at, last[at]))
            at = at - back[at]
            more = at >= starts[word]
            at, word = at[more], word[more]
        word, at, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(at, kind="stable")
        word, at, ids = word[order], at[order], ids[order]
        lost = np.flatnonzero(ids == self.unknown)
        if len(lost):
            spelled = [chr(c).encode("utf-8", "replace") for c in text[at[lost]].tolist()]
            times = np.ones(len(ids), np.int64)
            times[lost] = [len(s) for s in spelled]
            word, ids = np.repeat(word, times), np.repeat(ids, times)
            ids[ids == self.unknown] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64) + self.bytes_from
        return np.split(ids.astype("<i4"), np.searchsorted(word, np.arange(1, len(words))))

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, id and length of every occurrence of every piece in ``text``."""
        n, width = len(text), self.letters.shape[1]
        order, covered = np.unique(text, return_inverse=True)[1] + 1, 1
        while covered < width:  # rank by twice as many letters each time
            nxt = np.append(order[covered:], np.zeros(min(covered, n), np.int64))
            order = np.unique(order * (n + 2) + nxt, return_inverse=True)[1] + 1
            covered *= 2
        suffixes = np.argsort(order, kind="stable")
        padded = np.append(text, np.full(width, -1))

        def bound(after: bool) -> np.ndarray:
            low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), n)
            while (open_ := low < high).any():
                middle = (low + high) // 2
                have = padded[suffixes[np.minimum(middle, n - 1)][:, None] + np.arange(width)]
                differs = (have != self.letters) & (self.letters >= 0)
                first = differs.argmax(axis=1)
                rows = np.arange(len(first))
                less = np.where(differs.any(axis=1), have[rows, first] < self.letters[rows, first], after)
                low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
            return low

        low, high = bound(False), bound(True)
        counts = high - low
        piece = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[piece]
        return suffixes[place], self.ids[piece], self.lengths[piece]


def _last_merge(piece: str, index: dict[str, int], rank: np.ndarray) -> tuple[int, int]:
    """The two ids that merging letter by letter ends with before it makes ``piece``."""
    parts = list(piece)
    while len(parts) > 2:
        made = [(rank[index[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in index]
        if not made:
            return (-1, -1)
        i = min(made)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return index.get(parts[0], -1), index.get(parts[1], -1)


@dataclass(frozen=True)
class PieceEncoder:
    """Encodes and decodes with the SentencePiece BPE model at ``path``.

    ``max_words`` bounds the distinct words remembered per Python worker; others
    are matched again in each batch, with the same result.
    """

    path: str
    max_words: int = 700_000

    def vocabulary(self) -> Vocabulary:
        return kept(("pieces", self.path), lambda: Vocabulary.load(self.path))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the n + 1 offsets; a null text has none."""
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        values = [" " + v for v in coded.dictionary.to_pylist()]
        if " " in values:  # runs of spaces, or empty texts
            words = pa.array([_WORD.findall(" " + t) if t else [] for t in texts.to_pylist()], pa.list_(pa.string()))
            coded = words.flatten().dictionary_encode()
            values = coded.dictionary.to_pylist()
        known: dict[str, bytes] = kept(WORDS, dict, f"pieces {self.path}")
        new, found = [v for v in values if v not in known], {}
        size = 0
        block: list[str] = []
        for word in [*new, None]:
            if word is None or size > _LETTERS_AT_ONCE:
                if block:
                    ids = self.vocabulary().split([w.replace(" ", _SPACE) for w in block])
                    found.update((w, i.tobytes()) for w, i in zip(block, ids, strict=True))
                block, size = [], 0
            if word is not None:
                block.append(word)
                size += len(word)
        blobs = [known[v] if v in known else found[v] for v in values]
        if len(known) + len(found) <= self.max_words:
            known.update(found)
        lengths = np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4
        ids, ends = gathered(np.frombuffer(b"".join(blobs), "<i4"), lengths, coded.indices.to_numpy())
        bounds = words.offsets.to_numpy()
        return ids, np.append(0, ends)[bounds - bounds[0]]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids; a null list gives an empty text."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        bounds = ids.offsets.to_numpy()
        spelled = self.vocabulary().spelled.take(ids.flatten())
        # Laid end to end, the pieces are the texts already: only the offsets change.
        _, offsets, letters = spelled.buffers()
        ends = np.frombuffer(offsets, np.int32)[bounds - bounds[0]]
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), letters])
        texts = pc.if_else(pc.starts_with(texts, b" "), pc.binary_replace_slice(texts, 0, 1, b""), texts)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no letter
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def encode_pieces(docs: DataFrame, encoder: PieceEncoder, decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row; a null or empty text has no ids.

    With ``decoded`` a column of that name holds the text that the ids give
    back, as ``decode_pieces`` returns it. Both are then worked out by the same
    Python worker, where two steps in a row would take a worker each.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.encode(batch.column(1))
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
        columns = {"doc_id": batch.column(0), "ids": lists}
        if decoded:
            columns["decoded"] = encoder.decode(lists)
        return pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, ids array<int>" + ", decoded string" * decoded
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text")), run, schema, text_parts)


def decode_pieces(encoded: DataFrame, encoder: PieceEncoder) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its ``ids``, empty for null.

    The vocabulary writes a space as U+2581, so that character comes back as a
    space; all else comes back as it was.
    """
    kept_columns = [c for c in encoded.columns if c.lower() != "decoded"]
    at = kept_columns.index("ids")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = encoder.decode(batch.column(at))
        return pa.RecordBatch.from_arrays([*batch.columns, texts], [*kept_columns, "decoded"])

    fields = encoded.select(kept_columns).schema
    return map_batches(encoded.select(kept_columns), run, fields.add("decoded", "string"), text_parts)

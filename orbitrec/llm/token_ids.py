"""Exact token ids of whole texts, with each distinct word encoded once.

The vocabularies in use never join a word to the space-separated word after
it. So a text is cut before each single space, at single line breaks and
between words and the marks after them. Every distinct piece goes through the
``tokenizers`` library once, and the ids are put together again in the text's order. The result equals encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orbitrec.llm.worker import WORDS, gathered, kept

# A space before a non-space character starts a new piece; other spaces belong
# to a longer run of white space, which the tokenizer must see whole.
_PIECE_START = re.compile(r" (?=\S)")
_LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
_SPACE = "Ġ"  # how byte-level vocabularies write a space
_WORDS_PER_CALL = 50_000
# A run of these after letters is cut from them by the vocabularies in use. The
# apostrophe is none of them, as it can begin an ending such as 's.
_MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


def _cut(piece: str) -> list[str]:
    """Parts of a piece that have tokens of their own: lines, line breaks, and marks after a word."""
    parts = []
    for line in _LINE_BREAK.split(piece) if "\n" in piece else (piece,):
        word = line.rstrip(_MARKS)
        marks = line[len(word) :]
        # Some letters are spelled with an accent of their own at the end, which joins the marks.
        if marks and word.lstrip(" ").isalpha() and unicodedata.normalize("NFC", word[-1].lower())[-1].isalpha():
            parts += (word, marks, "\n")
        else:
            parts += (line, "\n")
    return parts[:-1]


def _split(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of each row of ids, given where the rows end."""
    flat, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]


@dataclass(frozen=True)
class WordEncoder:
    """Encodes texts with the tokenizer file at ``path``.

    ``max_words`` bounds the distinct words remembered per Python worker; words
    past it are encoded again in each batch, with the same result. The
    strings of special tokens in a text are ordinary text, which is safer for
    texts from outside, unless ``special_tokens``: then they stand for those
    tokens, as they do in the library by default.
    """

    path: str
    max_words: int = 800_000
    special_tokens: bool = False

    def _tokenizer(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _borders(self) -> tuple[np.ndarray, bool]:
        """Which tokens lie at a border between words, and whether they end a word or begin one.

        Vocabularies that mark the ends of words have no tokens for spaces.
        """
        tokenizer = kept(("tokenizer", self.path), self._tokenizer)
        suffix = tokenizer.model.end_of_word_suffix
        found = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, i in tokenizer.get_vocab().items():
            found[i] = token.endswith(suffix) if suffix else token.startswith(_SPACE)
        return found, bool(suffix)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each of some words of letters.

        They are encoded as one text, which takes the library half the time. If
        its tokens have more or fewer borders than there are words, the words
        are encoded in smaller parts, and in the end as separate pieces.
        """
        tokenizer = kept(("tokenizer", self.path), self._tokenizer)
        border, ending = kept(("borders", self.path), self._borders)
        between = " " if ending else ""  # words have their own space where that makes a difference
        ids = np.array(tokenizer.encode_batch_fast([between.join(words)], add_special_tokens=False)[0].ids, "<u4")
        at = np.flatnonzero(border[ids])
        if len(at) == len(words):
            return _split(ids, at + 1 if ending else np.append(at[1:], len(ids)))
        if len(words) < 100:
            return self._encode_pieces(words)
        half = len(words) // 2
        return self._encode_words(words[:half]) + self._encode_words(words[half:])

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        tokenizer = kept(("tokenizer", self.path), self._tokenizer)
        # One call for many pieces: its word numbers tell their tokens apart.
        coded = tokenizer.encode_batch([pieces], is_pretokenized=True, add_special_tokens=False)[0]
        sizes = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(pieces))
        return _split(np.array(coded.ids, "<u4"), np.cumsum(sizes))

    def _encode(self, pieces: set[str]) -> dict[str, bytes]:
        _, ending = kept(("borders", self.path), self._borders)
        words = [p for p in pieces if p[1:].isalpha() and (p[0] == " " or ending and p[0].isalpha())]
        found = {}
        for some, encode in ((words, self._encode_words), (list(pieces.difference(words)), self._encode_pieces)):
            for i in range(0, len(some), _WORDS_PER_CALL):
                part = some[i : i + _WORDS_PER_CALL]
                found.update(zip(part, encode(part), strict=True))
        return found

    def _ids_of(self, pieces: list[str]) -> tuple[bytes, np.ndarray]:
        """Little-endian ids of all pieces in a row, and how many each has.

        They are put together from the parts of pieces, which come from the
        worker's table where known.
        """
        words: dict[str, bytes] = kept(WORDS, dict, f"ids {self.path}")
        parts, first = [], []
        for piece in pieces:
            first.append(len(parts))
            if piece[-1:] in _MARKS or "\n" in piece:
                parts += _cut(piece)
            else:
                parts.append(piece)
        blobs = list(map(words.get, parts))
        new = self._encode({p for p, blob in zip(parts, blobs, strict=True) if blob is None})
        blobs = [new[p] if blob is None else blob for p, blob in zip(parts, blobs, strict=True)]
        if len(words) + len(new) <= self.max_words:
            words.update(new)
        sizes = np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4
        return b"".join(blobs), np.add.reduceat(sizes, np.array(first, np.int64))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the n + 1 offsets at which texts begin.

        A null text counts as an empty one.
        """
        texts = pc.fill_null(texts, "")
        pieces = pc.split_pattern(texts, " ")
        coded = pieces.flatten().dictionary_encode()
        values = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if any(c.isspace() or not c for c in pc.utf8_slice_codeunits(coded.dictionary, 0, 1).unique().to_pylist()):
            pieces = pa.array([_PIECE_START.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
            coded = pieces.flatten().dictionary_encode()
            values = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = coded.indices.to_numpy().astype(np.int64)
        first = pieces.offsets.to_numpy()[:-1] - pieces.offsets[0].as_py()
        # Only a text's first piece has no space before it.
        starts, of_start = np.unique(codes[first], return_inverse=True)
        codes[first] = len(values) + of_start
        table, lengths = self._ids_of([" " + v for v in values] + [values[i] for i in starts])
        ids, ends = gathered(np.frombuffer(table, "<u4"), lengths, codes)
        offsets = np.append(np.append(0, ends)[first], len(ids))
        return self._with_special(texts, ids, offsets) if self.special_tokens else (ids, offsets)

    def _with_special(self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same, with texts that hold a special token's string encoded whole by the library."""
        from tokenizers import Tokenizer

        tokenizer = kept(("tokenizer with special tokens", self.path), lambda: Tokenizer.from_file(self.path))
        held = np.zeros(len(texts), bool)
        for token in tokenizer.get_added_tokens_decoder().values():
            held |= pc.match_substring(texts, token.content, ignore_case=True).to_numpy(zero_copy_only=False)
        if not held.any():
            return ids, offsets
        parts = np.split(ids, offsets[1:-1])
        for i in np.flatnonzero(held).tolist():
            parts[i] = np.array(tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4")
        return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))

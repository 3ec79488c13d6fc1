"""Finding credentials in whole texts.

One Aho-Corasick automaton per Python worker looks for every keyword at once:
names such as ``password``, key prefixes, and all runs of four hexadecimal
digits, with which any long hexadecimal string begins. A regular expression
runs only from a hit on, and tokens that carry a checksum must pass it.
"""

from __future__ import annotations

import re
import zlib
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.llm.worker import kept, map_batches

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
#: Kinds in the order in which spans with one start are listed. The last two are tokens with a checksum.
KINDS = ("assign", "access", "hex", "github", "npm")

_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "hex": tuple(map("".join, product("0123456789abcdef", repeat=4))),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def base62_checksum(body: str) -> str:
    """CRC-32 of ``body`` in six base-62 digits, as such tokens end with."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _holds(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    if kind == "hex":
        return len(match[0]) >= 24
    return base62_checksum(match[1]) == match[2]


def _automaton() -> ahocorasick.Automaton:
    keywords = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, kind in enumerate(KINDS):
        for word in _KEYWORDS[kind]:
            keywords.add_word(word, i * 16 + len(word))
    keywords.make_automaton()
    return keywords


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every secret, by start; ends are exclusive.

    Matches of one kind don't overlap, the leftmost first. A match that is too
    short or fails its checksum is dropped, yet what it covers is not searched
    again for the same kind.
    """
    keywords = kept(("secret keywords",), _automaton)
    found, done = [], [0] * len(KINDS)
    # The one letter that becomes longer in lower case would shift what follows.
    for end, code in keywords.iter(text.replace("İ", "ı").lower()):
        kind, length = divmod(code, 16)
        start = end - length + 1
        if start >= done[kind] and (match := _PATTERNS[KINDS[kind]].match(text, start)):
            done[kind] = match.end()
            if _holds(KINDS[kind], match):
                found.append((start, kind, match.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row; a null or empty text has no spans."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [
            [{"kind": k, "start": i, "end": j} for k, i, j in find_secrets(t)] if t else []
            for t in batch.column(1).to_pylist()
        ]
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text")), run, f"doc_id bigint, spans {SPANS}"
    )


def _masked(text: str | None, mask: str) -> str | None:
    out, done = [], 0
    for _, start, end in find_secrets(text) if text else []:
        if end > done:
            out += [text[done:start], mask] if start >= done else []
            done = end
    return "".join([*out, text[done:]]) if out else text


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with all columns and rows, in whose ``text`` ``mask`` stands for every secret.

    Secrets that overlap get one mask. Null texts stay null.
    """
    at = docs.columns.index("text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([_masked(t, mask) for t in batch.column(at).to_pylist()], pa.string())
        return batch.set_column(at, batch.schema.field(at), texts.cast(batch.schema.field(at).type))

    return map_batches(docs, run, docs.schema)

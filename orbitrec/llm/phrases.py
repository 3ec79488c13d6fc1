"""Removing passages that an earlier document already holds.

A passage counts as repeated when ``window`` consecutive words of it also occur
in a document with a smaller id. The work goes in three passes over the texts,
each of which sends on only what the next one needs:

1. Every window is named by the rarest-looking (smallest-hashed) run of four
   words in it. Equal windows share that name, and neighbouring windows mostly
   do too, so there are few names. Names met only once rule out their windows;
   the others are noted in a bit table of fixed size.
2. Windows whose name recurs are compared across all documents by hash, which
   confirms the recurring ones and finds the first document of each.
3. Documents are dealt into shards with the confirmed windows that occur there.
   Each shard compiles its phrases into an Aho-Corasick automaton, in which a
   word is one letter, and streams its documents through it.

Hashes are sent in packed blocks, one per bucket and Arrow batch, in which
repeats are combined first: a passage that a third of all documents share costs
one entry per batch and shard, not one per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitrec.llm.id_ranges import range_number, range_starts
from orbitrec.llm.words import Words, packed, run_hashes, unpacked
from orbitrec.llm.worker import give_back, map_batches, text_parts

_NAME_WORDS = 4
_LETTERS = 0x10FFFF  # code points that an automaton's letters can take
_NONE = np.iinfo(np.int64).max


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash and name of every window that lies within one text."""
    hashes = words.hashes()
    ends = np.repeat(words.starts[1:], np.diff(words.starts))
    at = np.flatnonzero(ends - np.arange(len(ends)) >= window)
    names, covered, span = run_hashes(hashes, _NAME_WORDS), 1, window - _NAME_WORDS + 1
    while covered < span:  # the minimum over `span` places, in a few doubling steps
        step = min(covered, span - covered)
        names = np.minimum(names[: len(names) - step], names[step:])
        covered += step
    return at, run_hashes(hashes, window)[at], names[at]


def _slices(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Bucket (the leading ``bits``) and range of each bucket in sorted ``keys``."""
    buckets = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return list(zip(buckets[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(keys)], strict=True))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    # Every part gives a row for each bucket, so parts are not too small.
    return text_parts(batch, 8 << 20)


def _recurring_names(docs: DataFrame, window: int, bits: int, table_bits: int) -> np.ndarray:
    """A bit table, of ``2 ** table_bits`` bits, in which every recurring name is set.

    Its size is fixed. As it fills up it lets more single windows pass to the
    next step, which costs traffic there but changes no result.
    """
    part = max(3, table_bits - bits)

    def names(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        words = Words.of(batch.column(1))
        at, _, name = _windows(words, window)
        if not len(at):
            return None
        owner = words.owner()[at]
        new = np.append(True, (name[1:] != name[:-1]) | (owner[1:] != owner[:-1]))
        name = np.sort(name[new])
        # Two copies say as much as many: the name recurs.
        third = np.append([False, False], name[2:] == name[:-2]) if len(name) > 1 else np.zeros(1, bool)
        name = name[~third]
        rows = _slices(name, bits)
        return pa.RecordBatch.from_arrays(
            [pa.array([b for b, _, _ in rows]), pa.array([name[i:j].tobytes() for _, i, j in rows])],
            ["bucket", "names"],
        )

    def fill(table: pa.Table) -> pa.Table:
        names = np.sort(np.frombuffer(b"".join(table["names"].to_pylist()), np.uint64))
        again = names[1:][names[1:] == names[:-1]]
        flags = np.zeros(2**part, bool)
        flags[(again & np.uint64(2**part - 1)).astype(np.int64)] = True
        return pa.table({"bucket": table["bucket"][:1], "flags": [np.packbits(flags).tobytes()]})

    parts = (
        map_batches(docs.select("doc_id", "text"), names, "bucket bigint, names binary", _parts)
        .groupBy("bucket")
        .applyInArrow(fill, "bucket bigint, flags binary")
    )
    table = np.zeros((2**bits, 2**part // 8), np.uint8)
    for row in parts.toLocalIterator():
        table[row["bucket"]] = np.frombuffer(row["flags"], np.uint8)
    return table


def _confirmed(docs: DataFrame, window: int, bits: int, names: np.ndarray, starts: list[int]) -> DataFrame:
    """For each shard, given by its first id, its windows that recur and their first documents."""
    table = docs.sparkSession.sparkContext.broadcast(names)
    borders = np.array(starts[1:], np.int64)

    def shards(doc: np.ndarray) -> np.ndarray:
        return np.searchsorted(borders, doc, "right")

    def candidates(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        words = Words.of(batch.column(1))
        at, key, name = _windows(words, window)
        bit = (name & np.uint64(table.value.shape[1] * 8 - 1)).astype(np.int64)
        byte = table.value[(name >> np.uint64(64 - bits)).astype(np.int64), bit >> 3]
        recurs = (byte >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
        if not recurs.any():
            return None
        key = key[recurs]
        doc = batch.column(0).to_numpy()[words.owner()[at[recurs]]]
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        shard = shards(doc)
        new = np.append(True, (key[1:] != key[:-1]) | (shard[1:] != shard[:-1]))
        cuts = np.flatnonzero(new)
        last = doc[np.append(cuts[1:], len(doc)) - 1]
        key, doc = key[cuts], doc[cuts]
        more = last != doc  # further documents of the same shard hold it too
        rows = _slices(key, bits)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([b for b, _, _ in rows]),
                pa.array([key[i:j].tobytes() for _, i, j in rows]),
                pa.array([packed(doc[i:j]) for _, i, j in rows]),
                pa.array([np.packbits(more[i:j]).tobytes() for _, i, j in rows]),
            ],
            ["bucket", "keys", "docs", "more"],
        )

    def compare(group: pa.Table) -> pa.Table:
        give_back()
        key = np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint64)
        docs_of = [unpacked(d) for d in group["docs"].to_pylist()]
        doc = np.concatenate(docs_of)
        more = np.concatenate(
            [
                np.unpackbits(np.frombuffer(m, np.uint8), count=len(d)).astype(bool)
                for m, d in zip(group["more"].to_pylist(), docs_of, strict=True)
            ]
        )
        order = np.lexsort((doc, key))
        key, doc, more = key[order], doc[order], more[order]
        new = np.append(True, key[1:] != key[:-1])
        first = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        wanted = (doc > first) | more
        key, first, shard = key[wanted], first[wanted], shards(doc[wanted])
        order = np.argsort(shard, kind="stable")
        key, first, shard = key[order], first[order], shard[order]
        cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else []
        ends = [*cuts[1:], len(shard)]
        return pa.table(
            {
                "shard": pa.array(shard[cuts] if len(shard) else [], pa.int64()),
                "keys": pa.array([key[i:j].tobytes() for i, j in zip(cuts, ends, strict=False)], pa.binary()),
                "firsts": pa.array([packed(first[i:j]) for i, j in zip(cuts, ends, strict=False)], pa.binary()),
            }
        )

    blocks = "bucket bigint, keys binary, docs binary, more binary"
    return (
        map_batches(docs.select("doc_id", "text"), candidates, blocks, _parts)
        .groupBy("bucket")
        .applyInArrow(compare, "shard bigint, keys binary, firsts binary")
    )


def _covered(words: Words, doc: np.ndarray, marks: pa.Table, window: int) -> np.ndarray:
    """Which words of a shard lie in a phrase that an earlier document holds.

    Each phrase is taken from one place in the shard. Cut at every ``block``-th
    word, these places give blocks of which any window has a whole one. The
    automaton finds the blocks everywhere, and the windows around each find are
    looked up among the phrases: the work grows with the words, however often a
    block recurs.
    """
    covered = np.zeros(len(words.codes) + 1, np.int64)
    keys = np.frombuffer(b"".join(marks["keys"].to_pylist()), np.uint64)
    if not len(keys):
        return covered[:-1] > 0
    firsts = np.concatenate([unpacked(f) for f in marks["firsts"].to_pylist()])
    order = np.lexsort((firsts, keys))
    keys, firsts = keys[order], firsts[order]
    at, key, _ = _windows(words, window)
    place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    hit = np.flatnonzero(keys[place] == key)
    if not len(hit):
        return covered[:-1] > 0
    phrase = at[hit[np.unique(place[hit], return_index=True)[1]]]
    # By place: the first document that has the window, if it is a phrase.
    first = np.full(len(covered), _NONE)
    first[at[hit]] = firsts[place[hit]]

    block = (window + 1) // 2
    starts = np.unique(-(-phrase // block)) * block
    text = _spelled(words, starts, block)
    blocks = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for i in starts.tolist():
        blocks.add_word(text[i : i + block])
    blocks.make_automaton()
    here = np.fromiter((end for end, _ in blocks.iter(text)), np.int64) - block + 1
    owner = np.append(doc[words.owner()], 0)
    for back in range(window - block + 1):
        x = here[here >= back] - back
        gone = x[first[x] < owner[x]]
        covered[gone] += 1
        covered[gone + window] -= 1
    return np.cumsum(covered)[:-1] > 0


def _spelled(words: Words, starts: np.ndarray, length: int) -> str:
    """The shard's words with one letter for each that the blocks use, and one for all others."""
    letters = np.zeros(len(words.values), np.uint32)
    used = np.unique(words.codes[(starts[:, None] + np.arange(length)).ravel()])
    if len(used) >= _LETTERS:
        raise ValueError("a shard has too many distinct words; use fewer documents per shard")
    letters[used] = np.arange(1, len(used) + 1)
    return letters[words.codes].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    carry: tuple[str, ...] = (),
    shard_docs: int = 1024,
    shard_bytes: int = 16 << 20,
    table_bits: int = 28,
) -> DataFrame:
    """Drop each word in a run of ``window`` words that starts in an earlier document.

    Returns ``doc_id, n_words, n_removed, kept_text``, the last with the words
    that stay, joined by single spaces, and the columns named in ``carry``. "Earlier" means a smaller ``doc_id``;
    windows are judged on the input, and repeats within one document stay. A
    null or empty text gives no words and an empty text. Rows that share a
    ``doc_id`` count as one document each way; rows without one are left out.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text"),
        *(F.col(c).alias(f"carried_{c}") for c in carry),
    ).where("doc_id is not null")
    starts = range_starts(docs, shard_docs, "coalesce(octet_length(text), 0)", shard_bytes)
    bits = max(4, math.ceil(math.log2(max(1, len(starts)))))
    names = _recurring_names(docs, window, bits, table_bits)
    marks = _confirmed(docs, window, bits, names, starts)

    def locate(key: tuple, texts: pa.Table, marks: pa.Table) -> pa.Table:
        give_back()  # what the shard before this one took
        doc = texts["doc_id"].to_numpy()
        words = Words.of(texts["text"].combine_chunks())
        gone = _covered(words, doc, marks, window)
        counts = np.append(0, np.cumsum(gone))[words.starts]
        kept, bounds = np.array(words.values, object)[words.codes[~gone]].tolist(), words.starts - counts
        return pa.table(
            {c: texts[c] for c in carried.names}
            | {
                "doc_id": pa.array(doc, pa.int64()),
                "n_words": pa.array(np.diff(words.starts), pa.int64()),
                "n_removed": pa.array(np.diff(counts), pa.int64()),
                "kept_text": pa.array(
                    [" ".join(kept[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.string()
                ),
            }
        )

    carried = docs.drop("doc_id", "text").schema
    found = T.StructType([*carried.fields, *(T.StructField(c, T.LongType()) for c in ("doc_id", "n_words", "n_removed"))])
    found = found.add("kept_text", "string")
    shards = docs.withColumn("shard", range_number(starts).cast("bigint"))
    return (
        shards.groupBy("shard")
        .cogroup(marks.groupBy("shard"))
        .applyInArrow(locate, found)
        .select("doc_id", "n_words", "n_removed", "kept_text", *(F.col(f"carried_{c}").alias(c) for c in carry))
    )

"""Packing documents into training sequences of bounded size.

Every piece of text is a vector of what it uses up in a sequence: tokens, one
document, and attention cost (its length squared, as documents attend only to
themselves). Pieces are placed from the longest down, each into the open
sequence that has room in all three and suits it best; if none has, it opens a
new one. Groups of pieces are packed independently, so the work spreads over
tasks; a group leaves at most a few sequences partly filled.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.llm.token_ids import WordEncoder
from orbitrec.llm.worker import map_batches, text_parts
from orbitrec.session import cut_lineage

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how to choose among those with room.

    ``rule`` is ``residual``, the smallest weighted norm of the room left after
    placement, or ``dot``, the largest weighted dot product of the piece and
    what the sequence has already used. By default the document and attention
    limits are as large as ``tokens`` allows, so that tokens alone bind.
    """

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "residual"

    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float
        )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for every length, which must be in falling order.

    A piece that is too large for an empty sequence raises ``ValueError``.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights)[:, None]
    use = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]) / limits[:, None]
    if len(lengths) and use.max() > 1:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.empty((3, 1024))  # of the open sequences
    name, n_open, made = np.empty(1024, np.int64), 0, 0
    smallest = use[:, -1:] if len(lengths) else None
    for i in range(len(lengths)):
        need = use[:, i : i + 1]
        left = room[:, :n_open] - need
        fits = (left >= -1e-12).all(axis=0)
        if fits.any():
            if capacity.rule == "dot":
                worth = (weights * need * (1 - room[:, :n_open])).sum(axis=0)
            else:
                worth = -(weights * left * left).sum(axis=0)
            at = int(np.where(fits, worth, -np.inf).argmax())
            offset[i] = round((1 - room[0, at]) * limits[0])
        else:
            if n_open == room.shape[1]:
                room, name = np.tile(room, 2), np.tile(name, 2)
            at, n_open = n_open, n_open + 1
            room[:, at], name[at], made = 1, made, made + 1
        sequence[i] = name[at]
        room[:, at] -= need[:, 0]
        if (room[:, at : at + 1] < smallest - 1e-12).any():  # nothing more fits: the last takes its place
            n_open -= 1
            room[:, at], name[at] = room[:, n_open], name[n_open]
    return sequence, offset


def token_pieces(docs: DataFrame, encoder: WordEncoder, end_id: int, max_tokens: int) -> DataFrame:
    """Documents as pieces of at most ``max_tokens`` ids, each with its checksum.

    A document is its ids and ``end_id``; only one that is longer than
    ``max_tokens`` is cut. A null text counts as empty. Repeated rows give
    repeated pieces.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.encode(batch.column(1))
        sizes = np.diff(offsets) + 1
        counts = -(-sizes // max_tokens)
        of = np.repeat(np.arange(len(sizes)), counts)
        piece = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        lengths = np.minimum(sizes[of] - piece * max_tokens, max_tokens)
        begins = offsets[of] + piece * max_tokens
        end = np.array([end_id], "<u4").tobytes()
        last = piece == counts[of] - 1
        sums = [
            zlib.crc32(end, zlib.crc32(ids[b : b + n - 1])) if e else zlib.crc32(ids[b : b + n])
            for b, n, e in zip(begins.tolist(), lengths.tolist(), last.tolist(), strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(of)),
                pa.array(piece.astype(np.int32)),
                pa.array(piece * max_tokens),
                pa.array(lengths),
                pa.array(sums, pa.int64()),
            ],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text")), run, PIECES, text_parts)


def pack(pieces: DataFrame, capacity: Capacity, group_pieces: int = 20_000) -> DataFrame:
    """Place ``pieces`` (as from ``token_pieces``) into sequences.

    Adds ``sequence_id`` and ``offset``. Pieces are dealt by a hash into groups
    of about ``group_pieces``, whose size does not grow with the data. The
    placement depends only on the pieces, so a repeated task gives the same one.
    """
    pieces = cut_lineage(pieces, "pieces")
    n_groups = max(1, math.ceil(pieces.count() / group_pieces))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(
            sequence_id=group["pack_group"].to_numpy() * 2**32 + sequence, offset=offset
        ).drop(columns="pack_group")

    # Repeated rows hash alike; a random part would deal them out, but not repeatably.
    return (
        pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_groups)))
        .groupBy("pack_group")
        .applyInPandas(run, PIECES + ", sequence_id bigint, offset bigint")
    )


def sequences(docs: DataFrame, placed: DataFrame, encoder: WordEncoder, end_id: int) -> DataFrame:
    """The training sequences themselves: ids and the places where documents begin.

    ``placed`` comes from ``pack``; ``docs`` must hold each ``doc_id`` once.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.encode(batch.column(1))
        rows = [
            np.append(ids[offsets[i] : offsets[i + 1]], np.uint32(end_id)).astype(np.int32)[s : s + n]
            for i, (s, n) in enumerate(
                zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            )
        ]
        return pa.RecordBatch.from_arrays(
            [batch.column(4), batch.column(5), pa.array(rows, pa.list_(pa.int32()))],
            ["sequence_id", "offset", "ids"],
        )

    texts = docs.select("doc_id", "text").join(placed, "doc_id")
    parts = map_batches(
        texts.select("doc_id", "text", "start", "length", "sequence_id", "offset"),
        run,
        "sequence_id bigint, offset bigint, ids array<int>",
    )
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most a sequence's tokens
    return parts.groupBy("sequence_id").agg(ordered.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("offsets")
    )

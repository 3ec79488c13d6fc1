"""Token ids of documents in seekable binary files.

A file holds one Zstandard frame per document: its ids as little-endian
unsigned 32-bit integers. A skippable frame with the document ids and the seek
table of Zstandard's seekable format follow, with each frame's compressed and
plain size and a checksum of its plain bytes. So any Zstandard tool reads the
files, and a reader fetches and decompresses only the documents it wants.

Files hold ascending ranges of ``doc_id``. Each task writes files under names of
its own and returns one manifest row per finished file; what a lost or repeated
task leaves behind is in no manifest and is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitrec.llm.token_ids import WordEncoder
from orbitrec.session import cut_lineage

MANIFEST = "path string, first_doc_id bigint, n_documents bigint, n_tokens bigint"
_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_FOOTER, _FOOTER_SIZE = "<IBI", 9  # number of entries, flags, magic number
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a Hadoop-style path or URI."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return pafs.FileSystem.from_uri(path)


class _Writer:
    def __init__(self, folder: str, first: int):
        self.path, self.first = f"{folder}/tokens-{first:020d}-{uuid.uuid4().hex}.zst", first
        fs, inner = _open(self.path)
        fs.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out = fs.open_output_stream(inner, compression=None)
        self.pack = zstandard.ZstdCompressor(level=1).compress
        self.doc_ids, self.entries, self.n_tokens = [], [], 0

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.pack(ids)
        self.out.write(frame)
        self.doc_ids.append(doc_id)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.n_tokens += len(ids) // 4

    def close(self) -> tuple:
        index = np.array(self.doc_ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", _SKIPPABLE, len(index)) + index)
        self.entries.append((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = np.array(self.entries, _ENTRY).tobytes()
        self.out.write(struct.pack("<II", _SEEK_TABLE, len(table) + _FOOTER_SIZE) + table)
        self.out.write(struct.pack(_FOOTER, len(self.entries), 0x80, _SEEKABLE))
        self.out.close()
        return self.path, self.first, len(self.doc_ids), self.n_tokens


@dataclass
class TokenFile:
    """One file opened for reading; only the wanted documents are decompressed."""

    path: str

    def __post_init__(self) -> None:
        fs, inner = _open(self.path)
        self.file = fs.open_input_file(inner)
        size = self.file.size()
        n, flags, magic = struct.unpack(_FOOTER, self.file.read_at(_FOOTER_SIZE, size - _FOOTER_SIZE))
        if magic != _SEEKABLE or flags != 0x80:
            raise ValueError(f"{self.path} has no seek table with checksums")
        length = n * _ENTRY.itemsize
        table = self.file.read_at(length, size - _FOOTER_SIZE - length)
        self.entries = np.frombuffer(table, _ENTRY)
        self.starts = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]
        index = self.file.read_at(int(self.entries["packed"][-1]), int(self.starts[-1]))
        self.doc_ids = np.frombuffer(index, "<i8", offset=8)

    def read(self, places: Iterable[int]) -> Iterator[np.ndarray]:
        """Ids of the documents at these places in the file, checked."""
        unpack = zstandard.ZstdDecompressor().decompress
        for i in places:
            packed, plain, check = self.entries[i].tolist()
            ids = unpack(self.file.read_at(packed, int(self.starts[i])), max_output_size=plain)
            if len(ids) != plain or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != check:
                raise ValueError(f"{self.path}: document {self.doc_ids[i]} is damaged")
            yield np.frombuffer(ids, "<u4")


def write_token_files(docs: DataFrame, encoder: WordEncoder, end_id: int, folder: str) -> DataFrame:
    """Encode ``docs`` into files under ``folder`` and return their manifest.

    Rows are written in ascending ``doc_id`` order, repeated ids included; a
    null ``doc_id`` has no place in that order and is left out. A null text
    counts as empty, and every document ends with ``end_id``. No documents give
    an empty manifest. ``folder`` must be storage that all executors share.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            ids, offsets = encoder.encode(batch.column(1))
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                writer = writer or _Writer(folder, doc_id)
                writer.add(doc_id, ids[offsets[i] : offsets[i + 1]].tobytes() + end)
        if writer:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) for v in writer.close()],
                ["path", "first_doc_id", "n_documents", "n_tokens"],
            )

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
        .where("doc_id is not null")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return cut_lineage(ordered.mapInArrow(run, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """What the files hold: one row per document, with the checksum of its ids.

    ``start`` is the number of ids in all documents before it. Reading fails on
    a damaged frame.
    """
    n_files = max(1, manifest.count())
    # One row per file: a short table, so that one task may order it.
    before = F.sum("n_tokens").over(
        Window.orderBy("first_doc_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    )
    files = manifest.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                n = len(file.doc_ids)
                sizes = file.entries["plain"][:n].astype(np.int64) // 4
                sums = np.fromiter((zlib.crc32(x) for x in file.read(range(n))), np.int64, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids),
                        pa.array(row["start"] + np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                        pa.array(sums),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return files.repartition(n_files).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )

"""What the operators' Python tasks share: state per worker, Arrow helpers."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_STORE = "_orbitrec_llm_worker"
_TEXT_AT_ONCE = 4 << 20
WORDS = ("words",)  # the one table of known words that a worker keeps, whoever uses it


def kept(key: tuple, make: Callable[[], object], version: str = "") -> object:
    """A value that this Python process makes once and keeps between tasks.

    Spark reuses its Python workers, so tokenizers and word tables made for one
    task serve the next. Only the latest ``version`` of a key is kept, so that
    models which follow each other don't add up. Everything kept here can be
    made again at any time.
    """
    store = sys.modules.setdefault(_STORE, types.ModuleType(_STORE)).__dict__
    if store.get(key, (None,))[0] != version:
        store.pop(key, None)
        store[key] = (version, make())
    return store[key][1]


def give_back() -> None:
    """Return memory that is no longer used to the system.

    Allocators keep what was freed for their own process. An executor has a
    Python worker for every core, so what each of them holds on to adds up.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_parts(batch: pa.RecordBatch, most_bytes: int = _TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in parts of about ``most_bytes`` or one row each.

    An Arrow batch has a set number of rows, so its size follows the length of
    the texts. What is worked out for a part stays in proportion to this bound.
    """
    rows = max(1, min(batch.num_rows, batch.num_rows * most_bytes // max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        if part.num_rows > 1 and part.nbytes > 2 * most_bytes:
            half = part.num_rows // 2
            yield from text_parts(part.slice(0, half), most_bytes)
            yield from text_parts(part.slice(half), most_bytes)
        else:
            yield part


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
    parts: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]] = lambda batch: iter((batch,)),
) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``, cut by ``parts``, where it lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for part in parts(batch):
                    out = function(part)
                    if out is not None:
                        yield out
                    del out
                    give_back()

    return df.mapInArrow(run, schema)


def gathered(flat: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``codes`` of a ragged table laid end to end, and where each row ends."""
    codes = codes.astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    sizes = lengths[codes]
    ends = np.cumsum(sizes)
    at = np.repeat(starts[codes] - ends + sizes, sizes)
    at += np.arange(len(at))
    return flat[at], ends

"""Words of whole texts as flat NumPy arrays, and hashes of runs of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)  # odd 64-bit multipliers


@dataclass
class Words:
    """Words of several texts in a row: text ``i`` has ``codes[starts[i]:starts[i + 1]]``.

    A code is an index into ``values``, the distinct words. Words are cut at
    space and the control characters 9 to 13 only.
    """

    values: list[str]
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """A null text has no words."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        values = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist()
        codes = coded.indices.to_numpy().astype(np.int64)
        starts = lists.offsets.to_numpy().astype(np.int64)
        real = codes != (values.index("") if "" in values else -1)
        kept = np.append(0, np.cumsum(real))
        return cls(values, codes[real], kept[starts - starts[0]])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word in place."""
        table = np.fromiter(map(xxhash.xxh64_intdigest, self.values), np.uint64, len(self.values))
        return table[self.codes]

    def owner(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(_MIX[1])
    return h ^ (h >> np.uint64(31))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on; the last places have none."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for j in range(length):
        total = total * np.uint64(_MIX[0]) + words[j : j + n]
    return mixed(total)


def packed(numbers: np.ndarray) -> bytes:
    """Integers in as few bytes each as their range allows."""
    base = int(numbers.min()) if len(numbers) else 0
    span = (int(numbers.max()) - base) if len(numbers) else 0
    width = next(w for w in (1, 2, 4, 8) if span < 256**w)
    low = (numbers - base).astype(f"<u{width}")
    return base.to_bytes(8, "little", signed=True) + bytes([width]) + low.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    base = int.from_bytes(data[:8], "little", signed=True)
    return np.frombuffer(data, f"<u{data[8]}", offset=9).astype(np.int64) + base

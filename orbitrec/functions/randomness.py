"""Keyed, reproducible randomness as column expressions.

Every random draw is a pure function of a seed, a tag naming its purpose and
the keys of the thing drawn for (an id, a step, a slot, a coordinate). The
result does not depend on partitioning, row order or recomputation after an
executor loss, and draws never repeat across entities.

Two generators share that guarantee:

* ``u01(seed, tag, k1, k2, ...)`` takes the md5 of the text
  ``seed:tag:k1:k2...`` (integers in decimal), reads its first 13 hex digits
  as an integer and divides by 2^52. It is a published recipe that other
  tools can repeat exactly (the row split uses it), but building and hashing
  text costs microseconds per draw.
* ``hash_u01(seed, tag, k1, ...)`` chains Spark's native 64-bit xxHash over
  a 64-bit key naming the stream ``(seed, tag)`` and the integer keys, and
  keeps the top 52 bits. It runs inside generated code at
  a small fraction of the cost and drives the high-volume draws: dropout
  masks, initial vectors and mini-batch sampling.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value)


def u01(seed, tag: str, *keys) -> Column:
    """Uniform draw in [0, 1) keyed by ``seed``, ``tag`` and ``keys``."""
    parts = [_as_col(seed).cast("string"), F.lit(tag)]
    parts += [_as_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def stream_key(seed: int, tag: str) -> int:
    """A signed 64-bit key naming one random stream: ``(seed, tag)``.

    Computed once in Python, so per-row hashing only sees integers.
    """
    digest = hashlib.blake2b(f"{int(seed)}:{tag}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def sql_hash_u01(seed: int, tag: str, *keys: str) -> str:
    """SQL text of ``hash_u01``; ``keys`` are SQL expressions of integers."""
    parts = ", ".join([f"CAST({stream_key(seed, tag)} AS BIGINT)"] + [f"CAST({k} AS BIGINT)" for k in keys])
    return f"(CAST(shiftrightunsigned(xxhash64({parts}), 12) AS DOUBLE) / {TWO_POW_52!r}D)"


def _sql_key(k) -> str:
    if isinstance(k, Column):
        raise TypeError("keys of hash_u01 are column names, SQL text or integers")
    return str(int(k)) if isinstance(k, int) else f"({k})" if not str(k).isidentifier() else f"`{k}`"


def hash_u01(seed: int, tag: str, *keys) -> Column:
    """Uniform draw in [0, 1) from a native 64-bit hash of the stream key and keys.

    ``keys`` are column names, SQL expressions or integers.
    """
    return F.expr(sql_hash_u01(seed, tag, *[_sql_key(k) for k in keys]))


def uniform_index(n, seed: int, tag: str, *keys) -> Column:
    """Uniform integer in [0, n) from one keyed draw; ``n`` a number or column name."""
    size = str(int(n)) if isinstance(n, int) else _sql_key(n)
    draw = sql_hash_u01(seed, tag, *[_sql_key(k) for k in keys])
    return F.expr(f"CAST(floor({draw} * {size}) AS BIGINT)")


def sql_standard_normal(seed: int, tag: str, *keys: str) -> str:
    """SQL text of a Box-Muller standard normal draw over two keyed uniforms."""
    a = sql_hash_u01(seed, tag, *keys, "0")
    b = sql_hash_u01(seed, tag, *keys, "1")
    return f"(sqrt(-2.0D * ln(1.0D - {a})) * cos({2.0 * math.pi!r}D * {b}))"


def standard_normal(seed: int, tag: str, *keys) -> Column:
    """Standard normal draw by Box-Muller over two keyed uniforms.

    ``1 - u`` lies in (0, 1], so the logarithm is always finite.
    """
    return F.expr(sql_standard_normal(seed, tag, *[_sql_key(k) for k in keys]))


def sql_keep_mask(p: float, seed: int, tag: str, *keys: str) -> str:
    """SQL text of ``keep_mask``."""
    if p <= 0:
        return "1.0D"
    return f"(CASE WHEN {sql_hash_u01(seed, tag, *keys)} <= {float(p)!r}D THEN 0.0D ELSE 1.0D END)"


def keep_mask(p: float, seed: int, tag: str, *keys) -> Column:
    """1.0 when the coordinate survives dropout with probability ``p``, else 0.0.

    A coordinate is dropped when its draw is ``<= p``; with ``p = 0`` nothing
    is dropped, and the draw is skipped entirely.
    """
    return F.expr(sql_keep_mask(p, seed, tag, *[_sql_key(k) for k in keys]))

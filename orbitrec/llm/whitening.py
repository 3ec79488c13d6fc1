"""Whitening of embedding vectors with covariances from exactly summed squares.

The variance of the sum of two dimensions is the sum of their variances plus
twice their covariance. So Spark adds up the squared centred values of every
dimension and of every sum of two dimensions, in whole numbers, and differences
of those variances give every covariance without a rounding error. The matrix
put together from them is small and goes to an eigensolver.

Vectors are placed on a grid of whole numbers first. The fit counts every
distinct grid vector once, however many rows hold it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.llm.worker import map_batches
from orbitrec.session import cut_lineage, remove_own_folder, written_path

_WHOLE = pa.decimal128(38, 0)


def on_grid(vectors: DataFrame, column: str, cells: int = 64, origin: int = 1_000_000) -> DataFrame:
    """``vectors`` with ``x``, the number of the grid cell that each entry lies in.

    There are ``cells`` cells to a unit and the one from 0 on has number
    ``origin``. Rows are left out whose vector is null, holds an entry that is
    null, not finite or beyond the 64-bit range of the grid, or has another
    length than most vectors (of equally many, the longest).
    """
    reach = 2.0**61 / cells
    fine = vectors.where(f"{column} is not null and forall({column}, c -> c is not null and abs(c) < {reach!r}D)")
    placed = fine.withColumn(
        "x", F.expr(f"transform({column}, c -> floor({int(cells)} * cast(c as double)) + {int(origin)}L)")
    )
    lengths = placed.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return placed.where(F.size("x") == (usual["length"] if usual else 0))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _roomy(x: np.ndarray, times: int = 1) -> np.ndarray:
    """``x``, as Python integers if sums of squares of ``times * x`` could leave the 64-bit range."""
    return x if int(np.abs(x).max(initial=0)) * times < 2**22 else x.astype(object)


def _added_up(
    vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str, arrow_type: pa.DataType
) -> list:
    """The sums over all rows of the numbers that ``terms`` gives for a block of rows."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sums = terms(_matrix(batch.column(0)))
        values = [Decimal(int(s)) for s in sums] if arrow_type == _WHOLE else sums
        return pa.RecordBatch.from_arrays(
            [pa.array(range(len(sums)), pa.int32()), pa.array(values, arrow_type)], ["place", "value"]
        )

    parts = map_batches(vectors.select("x"), run, f"place int, value {kind}")
    # One row for each pair of dimensions, whatever the number of vectors.
    rows = parts.groupBy("place").agg(F.sum("value").cast(kind).alias("value")).collect()
    return [r["value"] for r in sorted(rows, key=lambda r: r["place"])]


@dataclass(frozen=True)
class Whitening:
    """How to whiten grid vectors: their mean and the main directions of their spread."""

    n: int  # distinct vectors
    sums: list[int]  # by dimension, over those vectors
    axes: np.ndarray  # unit eigenvectors in columns, the widest spread first
    spread: np.ndarray  # their eigenvalues
    explained: np.ndarray  # their shares of the total variance

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Centred rows along the axes, each over its standard deviation.

        NaN along an axis without any spread.
        """
        centre = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        flat = self.spread <= self.spread.max(initial=0) * len(self.sums) * np.finfo(float).eps
        scale = np.sqrt(np.where(flat, np.nan, self.spread))
        return ((x - centre).astype(float) - rest) @ self.axes / scale

    def deviation(self, x: np.ndarray) -> list[Decimal]:
        """The exact sum over dimensions of ``(n * x - sum)`` squared."""
        centre = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums], np.int64)
        away = _roomy(x - centre, self.n) * self.n - rest
        return [Decimal(int(d)) for d in (away * away).sum(axis=1)]


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from every distinct ``x`` of ``vectors``; None if there is none.

    ``x`` holds whole numbers, as many in each row.
    """
    first = vectors.select(F.size("x").alias("d")).first()
    if first is None:
        return None
    d = first["d"]
    totals = vectors.agg(F.count("*"), *(F.sum(F.col("x")[k].cast("decimal(38,0)")) for k in range(d))).first()
    n, sums = totals[0], [int(s) for s in totals[1:]]
    centre = np.array([s // n for s in sums], np.int64)
    left, right = np.triu_indices(d, 1)

    def squares(x: np.ndarray) -> np.ndarray:
        y = _roomy(x - centre)
        pairs = [np.square(y[:, k : k + 1] + y[:, k + 1 :]).sum(axis=0) for k in range(d)]
        return np.concatenate([np.square(y).sum(axis=0), *pairs])

    squared = [int(v) for v in _added_up(vectors, squares, "decimal(38,0)", _WHOLE)]
    # The centre is whole; what it lacks of the mean comes off here, exactly.
    # All variances are times n squared.
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    single = [n * q - r * r for q, r in zip(squared, rest, strict=False)]
    covariance = np.diag([v / n**2 for v in single])
    for i, j, q in zip(left.tolist(), right.tolist(), squared[d:], strict=True):
        of_sum = n * q - (rest[i] + rest[j]) ** 2
        covariance[i, j] = covariance[j, i] = (of_sum - single[i] - single[j]) / (2 * n**2)
    spread, axes = np.linalg.eigh(covariance)
    spread, axes = np.maximum(spread[::-1], 0)[:components], axes[:, ::-1][:, :components]
    total = sum(single) / n**2
    return Whitening(n, sums, axes, spread, spread / total if total else np.zeros(len(spread)))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariances of the whitened ``x`` are from those of unit, unrelated values.

    The largest difference of any entry; axes without spread don't count.
    """

    def products(x: np.ndarray) -> np.ndarray:
        white = fitted.whitened(x)
        return (white.T @ white).ravel()

    k = len(fitted.spread)
    measured = np.array(_added_up(vectors, products, "double", pa.float64())).reshape(k, k) / fitted.n
    error = np.abs(measured - np.eye(k))
    return float(np.nanmax(error)) if np.isfinite(error).any() else 0.0


def whiten(vectors: DataFrame, id_column: str, column: str, components: int = 16) -> DataFrame:
    """Whiten the vectors in ``column``, having learned from all distinct ones.

    Returns for each usable row (see ``on_grid``) ``id_column, n, deviation,
    whitened, explained, identity_error``: the number of distinct grid vectors,
    the exact sum over dimensions of ``(n * x - sum)`` squared, and by component
    the whitened value (null along an axis without spread) and its share of the
    total variance. There are as many components as dimensions if those are
    fewer. Without usable rows the result is empty.
    """
    rows = cut_lineage(on_grid(vectors.select(id_column, column), column).select(id_column, "x"), "grid")
    distinct = cut_lineage(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, components)
    error = identity_error(distinct, fitted) if fitted else 0.0
    remove_own_folder(vectors.sparkSession, written_path(distinct))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = _matrix(batch.column(1))
        white = fitted.whitened(x)
        values = pa.array(white.ravel(), from_pandas=True)
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
        lists = pa.ListArray.from_arrays(offsets, values)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(fitted.deviation(x), _WHOLE), lists], [id_column, "deviation", "whitened"]
        )

    fields = rows.selectExpr(
        id_column, "cast(null as decimal(38,0)) as deviation", "cast(null as array<double>) as whitened"
    ).schema
    explained = fitted.explained.tolist() if fitted else []
    return map_batches(rows, run, fields).select(
        id_column,
        F.lit(fitted.n if fitted else 0).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


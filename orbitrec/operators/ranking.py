"""Exact ranking of every catalogue item for every user, without shuffling pairs.

Exact metrics and top-k lists compare each user with the whole catalogue. The
users x items distances are never materialised as rows or shuffled. Users are
dealt over a fixed number of partitions for each core, every partition gets a copy
of the catalogue through the same shuffle, and a vectorised NumPy kernel computes
and counts distances per user, emitting only the per-user results. No catalogue
passes through the driver.

The catalogue is cut into chunks of at most ``max_broadcast_bytes`` (by a hash of
the item id), and each partition meets one chunk; per-chunk results are exact
partial counts, minima or top-k candidates that a final aggregation combines.
So a catalogue of any size works with bounded memory per task.

Distances sum squared differences coordinate by coordinate, left to right, so
they equal the JVM-side ``sq_dist`` expression bit for bit and ties are exact.
Ranks are counted on distances from one matrix product, which are off by a few
roundings; every item so close to a bound that this matters is compared again
by its exact distance.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The kernels below run in Python workers; ship this module's code with them
# so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Upper bound on distances held in memory at once by one task (users x items).
_BLOCK_ELEMENTS = 2_000_000
_PARTS_PER_CORE = 2
# With more probes than this, sorting a user's distances beats a pass for each probe.
_FEW_PROBES = 8

# From ids (ascending) and a matrix with a column for each, to a function of query rows.
Kernel = Callable[[np.ndarray, np.ndarray], Callable[[pa.RecordBatch], pa.RecordBatch]]


def _beside_catalog(
    queries: DataFrame, items: DataFrame, rank: int, max_broadcast_bytes: int, kernel: Kernel, schema: str
) -> tuple[DataFrame, int]:
    """Run ``kernel`` on all ``queries (user_id, w, ...)`` and every catalogue chunk.

    Where both tables have a ``model`` column, queries meet the items of their own
    model only. Returns the kernel's rows and the number of chunks.
    """
    if "model" in items.columns:
        sizes = {r["model"]: r["count"] for r in items.groupBy("model").count().collect()}
        # Queries of a model without items get a place of their own, after the others.
        place = (F.array_position(F.lit(list(sizes) or [None]).cast("array<bigint>"), F.col("model")) + len(sizes)) % (len(sizes) + 1)
        n_models, largest = len(sizes) + 1, max(sizes.values(), default=0)
    else:
        place, n_models, largest = F.lit(0), 1, items.count()
    n_chunks = max(1, math.ceil(largest * (rank + 1) * 8 / max_broadcast_bytes))
    n_tasks = _PARTS_PER_CORE * items.sparkSession.sparkContext.defaultParallelism
    n_parts = math.ceil(n_tasks / (n_chunks * n_models))

    def cells(chunk: Column, part: Column) -> Column:
        return ((place * n_chunks + chunk) * n_parts + part).cast("int").alias("_cell")

    chunk, part = F.pmod(F.xxhash64("id"), F.lit(n_chunks)), F.pmod(F.xxhash64("user_id"), F.lit(n_parts))
    catalog = items.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))).select(
        F.col("id").alias("user_id"), F.col("features").alias("w"), F.lit(True).alias("_is_item"),
        cells(chunk, F.col("_part")),
    )
    asked = queries.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))).select(
        *queries.columns, F.lit(False).alias("_is_item"), cells(F.col("_chunk"), part)
    )
    dealt = (
        asked.unionByName(catalog, allowMissingColumns=True)
        .repartitionById(n_models * n_chunks * n_parts, "_cell")
        .sortWithinPartitions(F.desc("_is_item"), "user_id")
        .drop("_cell")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, meet = [np.empty(0, np.int64)], [np.empty((0, rank))], None
        for batch in batches:
            n_items = batch.column("_is_item").true_count
            if n_items:
                ids.append(batch.column("user_id").slice(0, n_items).to_numpy())
                vectors.append(_matrix(batch.column("w").slice(0, n_items), rank))
            if n_items < batch.num_rows:
                if meet is None:  # all items come before the first query
                    known = np.concatenate(ids)
                    meet = kernel(known, np.ascontiguousarray(np.concatenate(vectors).T))
                    ids, vectors = [], []
                step = max(1, _BLOCK_ELEMENTS // max(1, len(known)))
                for start in range(n_items, batch.num_rows, step):
                    yield meet(batch.slice(start, step))

    return dealt.mapInArrow(run, schema), n_chunks


def _matrix(column: pa.Array, rank: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), rank)


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The rows of a list column as NumPy arrays."""
    offsets = column.offsets.to_numpy()
    return np.split(column.flatten().to_numpy(zero_copy_only=False), offsets[1:-1] - offsets[0])


def _distances(w: np.ndarray, mat_t: np.ndarray) -> np.ndarray:
    """Squared distances ``(n_users, n_items)``, folded over coordinates in order."""
    rank = mat_t.shape[0]
    d = w[:, 0:1] - mat_t[0][None, :]
    acc = d * d
    for k in range(1, rank):
        d = w[:, k : k + 1] - mat_t[k][None, :]
        acc += d * d
    return acc


def _near_distances(mat_t: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, float]]:
    """A function of user vectors: distances by one matrix product, and how far off they can be."""
    sq_h = (mat_t * mat_t).sum(axis=0)
    right = np.vstack([-2 * mat_t, np.ones(len(sq_h)), sq_h])

    def run(w: np.ndarray) -> tuple[np.ndarray, float]:
        sq_w = (w * w).sum(axis=1)
        largest = sq_w.max(initial=0) + sq_h.max(initial=0)
        if not largest < 1e300:  # the squares overflow
            return _distances(w, mat_t), 0.0
        return np.column_stack([w, sq_w, np.ones(len(w))]) @ right, 8 * (len(mat_t) + 4) * np.finfo(float).eps * largest

    return run


def _positions(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places in ``ids`` (ascending) of those ``wanted`` that it holds."""
    if not len(ids):
        return np.empty(0, np.int64)
    pos = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return pos[ids[pos] == wanted]


def _count_up_to(row: np.ndarray, bounds: np.ndarray, off: float, exact: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How many true distances are ``<=`` each bound, where ``row`` is at most ``off`` from them."""
    low, high = bounds - off, bounds + off
    if len(bounds) > _FEW_PROBES:
        ordered = np.sort(row)
        counts = np.searchsorted(ordered, low, side="left")
        sizes = np.searchsorted(ordered, high, side="right") - counts
        if sizes.any():
            order = np.argsort(row)
            unsure = np.concatenate([order[a : a + n] for a, n in zip(counts, sizes, strict=True)])
    else:
        counts, found = np.empty(len(bounds), np.int64), []
        for k in range(len(bounds)):
            below = row < low[k]
            counts[k] = np.count_nonzero(below)
            found.append(np.flatnonzero(below != (row <= high[k])))
        sizes = np.array([len(f) for f in found], np.int64)
        if sizes.any():
            unsure = np.concatenate(found)
    if sizes.any():
        of = np.repeat(np.arange(len(bounds)), sizes)
        counts = counts + np.bincount(of[exact(unsure) <= bounds[of]], minlength=len(bounds))
    return counts


def _count_kernel(ids: np.ndarray, mat_t: np.ndarray) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    near_distances = _near_distances(mat_t)

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        w = _matrix(rows.column("w"), len(mat_t))
        near, off = near_distances(w)
        probes, excluded = _lists(rows.column("probe_dist")), _lists(rows.column("exclude"))
        counts, lowest = [], np.full(len(w), np.inf)
        for r, (bounds, exclude) in enumerate(zip(probes, excluded, strict=True)):
            row = near[r]
            row[_positions(ids, exclude)] = np.inf

            def exact(at: np.ndarray, r: int = r) -> np.ndarray:
                return _distances(w[r : r + 1], mat_t[:, at])[0]

            counts.append(_count_up_to(row, bounds, off, exact))
            low = row.min(initial=np.inf)
            if low < np.inf:
                lowest[r] = exact(np.flatnonzero(row <= low + 2 * off)).min()
        sizes = [len(p) for p in probes]
        least = np.repeat(lowest, sizes)
        columns = {
            name: pa.array(np.repeat(rows.column(name).to_numpy(), sizes))
            for name in ("model", "user_id")
            if name in rows.schema.names
        }
        return pa.RecordBatch.from_pydict(
            columns
            | {
                "item_id": rows.column("probe_ids").flatten(),
                "n_closer": pa.array(np.concatenate(counts).astype(np.int64)),
                "min_other": pa.array(least, mask=~np.isfinite(least)),
                "d": rows.column("probe_dist").flatten(),
                "weight": rows.column("probe_weight").flatten(),
            }
        )

    return run


def closer_counts(
    queries: DataFrame,
    items: DataFrame,
    rank: int,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """For each user and probe item, count catalogue items at least as close.

    ``queries``: one row per user with ``user_id``, ``w`` (the user vector),
    ``exclude`` (item ids that do not compete) and parallel arrays
    ``probe_ids`` / ``probe_dist`` (each probe's squared distance to the user)
    / ``probe_weight`` (a count carried through, such as the probe's rows).
    ``items``: the catalogue ``(id, features)``. Several models can be ranked at
    once: then both tables and the output also have a ``model`` column.

    Output per (user, probe): ``n_closer``, the number of catalogue items not
    in ``exclude`` whose squared distance is ``<= probe_dist`` (ties count),
    ``min_other``, the smallest squared distance among those items (null
    when every catalogue item is excluded), and the probe's ``d`` and
    ``weight``, so callers need no join back to the probes.
    """
    model = ["model"] if "model" in items.columns else []
    cols = queries.select(
        *model, "user_id", "w", F.array_compact("exclude").alias("exclude"), "probe_ids", "probe_dist",
        F.col("probe_weight").cast("array<bigint>").alias("probe_weight"),
    )
    schema = "user_id long, item_id long, n_closer long, min_other double, d double, weight long"
    if model:
        schema = f"model long, {schema}"
    counted, n_chunks = _beside_catalog(cols, items, rank, max_broadcast_bytes, _count_kernel, schema)
    if n_chunks == 1:
        return counted
    return counted.groupBy(*model, "user_id", "item_id").agg(
        F.sum("n_closer").cast("long").alias("n_closer"),
        F.min("min_other").alias("min_other"),
        F.max("d").alias("d"),
        F.max("weight").alias("weight"),
    )


def _topk_kernel(k: int) -> Kernel:
    def of_catalog(ids: np.ndarray, mat_t: np.ndarray) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def run(rows: pa.RecordBatch) -> pa.RecordBatch:
            dist = _distances(_matrix(rows.column("w"), len(mat_t)), mat_t)
            chosen = []
            for row, exclude in zip(dist, _lists(rows.column("exclude")), strict=True):
                row[_positions(ids, exclude)] = np.inf
                cand = np.flatnonzero(np.isfinite(row))
                if len(cand) > k:
                    kth = np.partition(row[cand], k - 1)[k - 1]
                    cand = cand[row[cand] <= kth]
                chosen.append(cand[np.lexsort((ids[cand], row[cand]))[:k]])
            of, at = np.repeat(np.arange(len(dist)), [len(c) for c in chosen]), np.concatenate(chosen)
            return pa.RecordBatch.from_arrays(
                [pa.array(rows.column("user_id").to_numpy()[of]), pa.array(ids[at]), pa.array(dist[of, at])],
                ["user_id", "item_id", "sq_dist"],
            )

        return run

    return of_catalog


def nearest_items(
    queries: DataFrame,
    items: DataFrame,
    rank: int,
    k: int,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The ``k`` nearest catalogue items per user, skipping excluded ones.

    ``queries``: ``(user_id, w, exclude)``. Output ``(user_id, position,
    item_id, sq_dist)`` with positions 1..min(k, candidates), ordered by
    distance and then by smaller item id.
    """
    cols = queries.select("user_id", "w", F.array_compact("exclude").alias("exclude"))
    schema = "user_id long, item_id long, sq_dist double"
    merged, _ = _beside_catalog(cols, items, rank, max_broadcast_bytes, _topk_kernel(k), schema)
    # At most k candidates per user and chunk reach this window.
    w = Window.partitionBy("user_id").orderBy("sq_dist", "item_id")
    ranked = merged.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k).select(
        "user_id", F.col("position").cast("int"), "item_id", "sq_dist"
    )


def _all_kernel(ids: np.ndarray, mat_t: np.ndarray) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        dist = _distances(_matrix(rows.column("w"), len(mat_t)), mat_t)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(rows.column("user_id").to_numpy(), len(ids))),
                pa.array(np.tile(ids, len(dist))),
                pa.array(dist.reshape(-1)),
            ],
            ["user_id", "item_id", "sq_dist"],
        )

    return run


def all_distances(
    users: DataFrame,
    items: DataFrame,
    rank: int,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Squared distance of every user ``(user_id, w)`` to every catalogue item."""
    schema = "user_id long, item_id long, sq_dist double"
    return _beside_catalog(users.select("user_id", "w"), items, rank, max_broadcast_bytes, _all_kernel, schema)[0]

"""Vectors for users that a trained model doesn't know, with its items held as they are.

When item vectors stay fixed, users don't affect each other. So Spark gathers
each user's items once and a task learns the vectors of its own users to the
end, all of them in step; there is no job and no shuffle per training step.

A user starts at the mean of their items and then takes the steps of regular
training: rows of the user as positives, uniform negatives, the hardest one
weighted by the estimated rank, an AdaGrad step and the norm ball. Negatives are
drawn from a pool that every task gets. Its size is checked: a catalogue beyond
``max_pool_bytes`` gives a uniform sample of its items.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers get this module's code with their tasks and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_AT_ONCE = 200_000  # users are learned in groups with about so many items in all
_USERS_AT_ONCE = 1_000


def _draws(seed: int, *keys: np.ndarray) -> np.ndarray:
    """Uniform numbers in [0, 1) that depend on nothing but the seed and the keys."""
    h = np.uint64(seed % 2**64)
    with np.errstate(over="ignore"):
        for key in keys:
            h = (h ^ key.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            h = h ^ (h >> np.uint64(31))
    return (h >> np.uint64(11)) / 2.0**53


def _clipped(w: np.ndarray, max_sq_norm: float) -> np.ndarray:
    norm = np.sqrt((w * w).sum(axis=1, keepdims=True))
    return np.where(norm**2 > max_sq_norm, w * np.sqrt(max_sq_norm) / np.maximum(norm, 1e-300), w)


def _learned(users: pd.DataFrame, pool: tuple[np.ndarray, np.ndarray], n_items: int, s: dict) -> pd.DataFrame:
    """Vectors and accumulators of ``users (user_id, items: list of (item_id, n, features))``."""
    pool_ids, pool_vectors = pool
    ids = users["user_id"].to_numpy(np.int64)
    sizes = np.fromiter(map(len, users["items"]), np.int64, len(users))
    entries = [e for items in users["items"] for e in items]
    item = np.array([e["item_id"] for e in entries], np.int64)
    times = np.array([e["n"] for e in entries], np.int64)
    vectors = np.array([e["features"] for e in entries], float)
    first = np.cumsum(sizes) - sizes
    rows = np.add.reduceat(times, first)
    upto = np.cumsum(times)  # the places of each entry's rows, through all users
    begin = (upto - times)[first]
    w = _clipped(np.add.reduceat(vectors * times[:, None], first) / rows[:, None], s["max_sq_norm"])
    squares = np.zeros(len(users))
    user, sample, slot = ids[:, None], np.arange(s["samples"])[None, :], np.arange(s["negatives"])[None, None, :]
    for step in range(s["steps"]):
        at = np.full((1, 1), step)
        row = (_draws(s["seed"], user, at, sample) * rows[:, None]).astype(np.int64)
        positive = np.searchsorted(upto, begin[:, None] + row, "right")
        negative = (_draws(s["seed"] + 1, user[..., None], at[..., None], sample[..., None], slot) * len(pool_ids)).astype(int)
        near = np.square(w[:, None] - vectors[positive]).sum(axis=-1)
        far = np.square(w[:, None, None] - pool_vectors[negative]).sum(axis=-1)
        violation = s["margin"] + near[..., None] - far
        impostor = (violation >= 0) & (pool_ids[negative] != item[positive][..., None])
        found = impostor.sum(axis=-1)
        hardest = np.where(impostor, violation, -np.inf).argmax(axis=-1)
        other = pool_vectors[np.take_along_axis(negative, hardest[..., None], -1)[..., 0]]
        weight = np.where(found > 0, np.log2(n_items * found // s["negatives"] + 3), 0)
        gradient = (2 * weight[..., None] * (other - vectors[positive])).sum(axis=1)
        squares += np.square(gradient).sum(axis=1)
        pace = s["learning_rate"] / np.sqrt(np.where(squares > 0, squares, 1))
        w = _clipped(w - pace[:, None] * gradient, s["max_sq_norm"])
    return pd.DataFrame({"id": ids, "n_rows": rows, "features": list(w), "grad_sq_sum": squares})


def learn_user_vectors(
    pairs: DataFrame,
    items: DataFrame,
    rank: int,
    seed: int = 42,
    steps: int = 100,
    samples: int = 8,
    negatives: int = 20,
    margin: float = 1.0,
    learning_rate: float = 0.05,
    max_sq_norm: float = 1.0,
    max_pool_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """One vector for each user of ``pairs (user_id, item_id, n)``, learned from their items.

    ``items (id, features)`` holds usable vectors of length ``rank``; pairs with
    other items are left out, and so are users without any known item. Returns
    ``(id, n_rows, features, grad_sq_sum)``, with the user's known rows and the
    accumulator that later training goes on from. The result depends on the seed
    alone, not on how the rows are partitioned.
    """
    vectors = items.select(F.col("id").alias("item_id"), "features")
    n_items = items.count()
    share = max_pool_bytes / max(1, n_items * 8 * (rank + 1))
    pool = vectors if share >= 1 else vectors.where(F.pmod(F.xxhash64("item_id"), F.lit(10**6)) < int(share * 10**6))
    pool = pool.toPandas().sort_values("item_id")
    shared = pairs.sparkSession.sparkContext.broadcast(
        (pool["item_id"].to_numpy(np.int64), np.array(pool["features"].tolist(), float).reshape(-1, rank))
    )
    s = {
        "seed": int(seed), "steps": steps, "samples": samples, "negatives": negatives, "margin": margin,
        "learning_rate": learning_rate, "max_sq_norm": max_sq_norm,
    }

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            group = batch["items"].map(len).cumsum() // _PAIRS_AT_ONCE
            for _, users in batch.groupby(group):
                for i in range(0, len(users), _USERS_AT_ONCE):
                    yield _learned(users.iloc[i : i + _USERS_AT_ONCE], shared.value, n_items, s)

    # A user's list holds distinct items, so the catalogue bounds it.
    entry = F.struct("item_id", "n", "features")
    gathered = pairs.join(vectors, "item_id").groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("items"))
    return gathered.mapInPandas(run, "id bigint, n_rows bigint, features array<double>, grad_sq_sum double")

"""Nearest vectors by cosine, with a navigable small-world graph per shard.

Vectors are dealt into shards. Each shard links its vectors to near and varied
neighbours on several levels, the higher ones with ever fewer vectors, and
stores the links as one flat array per level. A search enters at the top, walks
towards the query and widens at the bottom; the shards' best are then merged.
Many searches walk in step, as array operations.

Equal vectors are indexed once, with as many of their ids as a result can show.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitrec.session import cut_lineage

_STEP = 4  # vectors whose links one step of a search follows
_BATCH = 512  # vectors inserted, or searched for, at once


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest values in each row, in falling order."""
    if scores.shape[1] > count:
        part = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        scores = np.take_along_axis(scores, part, 1)
        return np.take_along_axis(part, np.argsort(-scores, axis=1, kind="stable"), 1)
    return np.argsort(-scores, axis=1, kind="stable")


def _walk(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest places found from ``entries`` on, and their cosines; -1 is none."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    seen[rows, entries] = True
    found = entries
    scores = np.where(found >= 0, np.einsum("qkd,qd->qk", vectors[found], queries), -np.inf)
    order = _best(scores, width)
    found, scores = np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
    opened = np.zeros(found.shape, bool)
    active = np.arange(len(queries))
    while len(active):
        waiting = np.where(opened[active], -np.inf, scores[active])
        step = _best(waiting, _STEP)
        live = np.take_along_axis(waiting, step, 1) > -np.inf
        going = live.any(axis=1)
        active, step, live = active[going], step[going], live[going]
        if not len(active):
            break
        at = active[:, None]
        opened[at, step] |= live
        new = links[found[at, step]]
        new[~live] = -1
        new = np.sort(new.reshape(len(active), -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[at, new]] = -1
        seen[at, new] = True
        near = np.where(new >= 0, np.einsum("qkd,qd->qk", vectors[new], queries[active]), -np.inf)
        every, marks = np.hstack([found[active], new]), np.hstack([opened[active], new < 0])
        all_scores = np.hstack([scores[active], near])
        order = _best(all_scores, width)
        if found.shape[1] < order.shape[1]:
            grow = ((0, 0), (0, order.shape[1] - found.shape[1]))
            found = np.pad(found, grow, constant_values=-1)
            scores = np.pad(scores, grow, constant_values=-np.inf)
            opened = np.pad(opened, grow, constant_values=True)
        k = order.shape[1]
        found[active, :k] = np.take_along_axis(every, order, 1)
        scores[active, :k] = np.take_along_axis(all_scores, order, 1)
        opened[active, :k] = np.take_along_axis(marks, order, 1)
    return found, scores


def _varied(vectors: np.ndarray, near: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` links for each row of ``near``: first those not nearer to a chosen one."""
    order = np.argsort(-scores, axis=1, kind="stable")
    near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
    between = np.matmul(vectors[near], vectors[near].transpose(0, 2, 1))
    chosen = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        hidden = ((between[:, j] > scores[:, j, None]) & chosen).any(axis=1)
        chosen[:, j] = (near[:, j] >= 0) & ~hidden
    order = np.argsort(np.where(near < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(near, order, 1)


@dataclass
class Graph:
    """Unit vectors and, for each level from the top down, a row of links per vector."""

    vectors: np.ndarray
    levels: list[np.ndarray]
    top: np.ndarray  # where searches enter

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = 16, width: int = 64) -> Graph:
        n = len(vectors)
        vectors = np.ascontiguousarray(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.float32)
        height = np.random.default_rng(n).geometric(1 - 1 / links, n) - 1
        order = np.argsort(-height, kind="stable")
        height = np.minimum(height, max(0, int(math.log(max(n, 1), links)) - 1))
        graph = cls(vectors, [], order[: 4 * links])
        for level in range(int(height.max(initial=0)), -1, -1):
            above = int((height > level).sum())
            graph._add_level(order[: int((height >= level).sum())], above, links * (1 if level else 2), width)
        return graph

    def _add_level(self, members: np.ndarray, above: int, count: int, width: int) -> None:
        links = np.full((len(self.vectors), count), -1, np.int32)
        done = 0
        while done < len(members):
            new = members[done : done + max(count, min(_BATCH, done))]
            own = self.vectors[new]
            # The new ones among themselves, and what a search finds of the rest.
            scores = own @ own.T
            np.fill_diagonal(scores, -np.inf)
            near = np.where(scores > -np.inf, new[None, :], -1)
            some = _best(scores, width)
            near, scores = np.take_along_axis(near, some, 1), np.take_along_axis(scores, some, 1)
            if done:
                if done >= above > 0:
                    entries = self._descend(own)
                else:
                    entries = np.tile(members[: min(done, 4 * count)], (len(new), 1))
                found, found_scores = _walk(self.vectors, links, own, entries, width)
                near, scores = np.hstack([near, found]), np.hstack([scores, found_scores])
                some = _best(scores, width)
                near, scores = np.take_along_axis(near, some, 1), np.take_along_axis(scores, some, 1)
            chosen = _varied(self.vectors, near, scores, count // 2)
            links[new, : chosen.shape[1]] = chosen
            self._link_back(links, new, chosen)
            done += len(new)
        self.levels.append(links)

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        """Let what the new ones link to link to them, keeping each row's best links."""
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        rows, first, sizes = np.unique(target, return_index=True, return_counts=True)
        if not len(rows):
            return
        more = np.full((len(rows), sizes.max()), -1)
        more[np.repeat(np.arange(len(rows)), sizes), np.arange(len(target)) - np.repeat(first, sizes)] = source
        near = np.hstack([links[rows], more])
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        for i in range(0, len(rows), _BATCH):
            part, at = near[i : i + _BATCH], rows[i : i + _BATCH]
            scores = np.einsum("qkd,qd->qk", self.vectors[part], self.vectors[at])
            scores[part < 0] = -np.inf
            links[at] = _varied(self.vectors, part, scores, links.shape[1])

    def _descend(self, queries: np.ndarray, width: int = 8) -> np.ndarray:
        entries = np.tile(self.top, (len(queries), 1))
        for links in self.levels:
            entries, _ = _walk(self.vectors, links, queries, entries, width)
        return entries

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Places of about the ``width`` nearest vectors to each query; -1 is none."""
        queries = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32)
        *upper, bottom = self.levels
        out = []
        for i in range(0, len(queries), _BATCH):
            part = queries[i : i + _BATCH]
            entries = Graph(self.vectors, upper, self.top)._descend(part)
            out.append(_walk(self.vectors, bottom, part, entries, width)[0])
        size = max(x.shape[1] for x in out)
        return np.vstack([np.pad(x, ((0, 0), (0, size - x.shape[1])), constant_values=-1) for x in out])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def nearest_vectors(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    width: int = 200,
    shard_rows: int = 10_000,
    query_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest other rows of each row for which the SQL condition ``is_query`` holds.

    Takes ``vec_id, embedding`` and returns ``query_id, rank, vec_id, score``,
    where ``score`` is the cosine of the original vectors in double precision.
    Ties go to the smaller id. Rows without an id, and vectors that are null,
    empty, zero or hold a null or non-finite component take no part; vectors of
    different lengths are not compared. A larger ``width`` finds more of the true
    nearest and takes longer. Queries go through each shard in blocks of about
    ``query_rows``.
    """
    usable = cut_lineage(
        vectors.select(
            F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
        )
        .where("vec_id is not null and size(vector) > 0 and exists(vector, x -> x != 0)")
        .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"),
        "vectors",
    )
    # Any query sees at most k of the ids of equal vectors besides its own.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = (
        usable.withColumn("place", place)
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    distinct = cut_lineage(distinct, "vectors")
    n_shards = max(1, math.ceil(distinct.count() / shard_rows))
    queries = usable.where(is_query)
    n_blocks = max(1, math.ceil(queries.count() / query_rows))

    def build(table: pa.Table) -> pa.Table:
        graph = Graph.build(_matrix(table["vector"]))
        levels = [pa.array(x.ravel()) for x in graph.levels]
        flat = pa.ListArray.from_arrays(
            np.append(0, np.cumsum([len(x) for x in levels])).astype(np.int32), pa.concat_arrays(levels)
        )
        return pa.table(
            {
                "size": table["size"][:1],
                "shard": table["shard"][:1],
                "vectors": pa.array([_matrix(table["vector"]).tobytes()], pa.binary()),
                "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                "links": pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat),
                "top": pa.array([graph.top.astype(np.int32)], pa.list_(pa.int32())),
            }
        )

    index = cut_lineage(
        distinct.withColumn("size", F.size("vector"))
        .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(n_shards)))
        .groupBy("size", "shard")
        .applyInArrow(
            build,
            "size int, shard bigint, vectors binary, ids array<array<bigint>>, links array<array<int>>, top array<int>",
        ),
        "vector-graphs",
    )

    def search(key: tuple, graphs: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if graphs.num_rows and asked.num_rows:
            row, size = graphs.slice(0, 1), key[0].as_py()
            base = np.frombuffer(row["vectors"][0].as_py(), np.float64).reshape(-1, size)
            unit = (base / np.linalg.norm(base, axis=1, keepdims=True)).astype(np.float32)
            levels = [x.values.to_numpy().reshape(len(base), -1) for x in row["links"][0]]
            ids = row["ids"][0].as_py()
            graph = Graph(unit, levels, np.array(row["top"][0].as_py(), np.int64))
            wanted = _matrix(asked["vector"])
            norms = np.sqrt((base * base).sum(axis=1))
            for query, vector, near in zip(
                asked["vec_id"].to_pylist(), wanted, graph.search(wanted, width), strict=True
            ):
                near = near[near >= 0]
                scores = (base[near] * vector).sum(axis=1) / (norms[near] * np.sqrt((vector * vector).sum()))
                order = np.argsort(-scores, kind="stable")
                # All that tie with the last one needed, so that the smaller ids win.
                enough = scores[order[min(k, len(order) - 1)]]
                rows = [(-s, i) for p, s in zip(near, scores, strict=True) if s >= enough for i in ids[p] if i != query]
                for score, i in sorted(rows)[:k]:
                    out["query_id"].append(query)
                    out["vec_id"].append(i)
                    out["score"].append(-score)
        return pa.table(
            {
                "query_id": pa.array(out["query_id"], pa.int64()),
                "vec_id": pa.array(out["vec_id"], pa.int64()),
                "score": pa.array(out["score"], pa.float64()),
            }
        )

    keys = ["size", "shard", "block"]
    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    asked = queries.select(
        "vec_id",
        "vector",
        F.size("vector").alias("size"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"),
        F.expr(f"explode(sequence(0L, {n_shards - 1}L))").alias("shard"),
    )
    found = (
        index.select("*", blocks)
        .groupBy(*keys)
        .cogroup(asked.groupBy(*keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

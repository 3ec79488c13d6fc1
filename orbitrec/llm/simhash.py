"""Near-duplicate documents by SimHash fingerprints within a few bits.

Distinct fingerprints are partitioned by a vantage-point tree: a node splits
them at a Hamming distance from its vantage point. The top of the tree deals
them into shards, and each shard grows the rest for its own. By the triangle
inequality a fingerprint's near ones lie on its own side of a split, or also on
the other if its distance is within the radius of the boundary; then it is
looked up on both sides. So every pair within the radius is compared.

Shards return links that join what is near, not all pairs of a group, and the
groups are the connected components of those links.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.llm.components import connected_components
from orbitrec.llm.words import Words
from orbitrec.llm.worker import map_batches, text_parts
from orbitrec.session import cut_lineage

_LEAF = 256  # fingerprints compared one by one at the ends of the tree
_BLOCK = 1 << 20  # distances held at once


def text_fingerprints(texts: pa.Array, shingle_words: int = 4, seed: int = 42) -> np.ndarray:
    """A 64-bit SimHash of each text, over its overlapping runs of words.

    Letters A to Z count as lower case. A text with fewer words is one run; one
    with none has fingerprint 0. A bit is set if over half of the runs' XXH64
    values have it, repeated runs counting each time.
    """
    words = Words.of(pc.ascii_lower(texts))
    spelled = np.array([*words.values, ""], object)[words.codes].tolist()
    sizes = np.diff(words.starts)
    runs = map(" ".join, zip(*(spelled[k:] for k in range(shingle_words)), strict=False))
    n = max(0, len(spelled) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), np.uint64, n)
    out = np.zeros(len(sizes), np.uint64)
    for i in np.flatnonzero((sizes > 0) & (sizes < shingle_words)):
        out[i] = xxhash.xxh64_intdigest(" ".join(spelled[words.starts[i] : words.starts[i + 1]]), seed)
    full = np.flatnonzero(sizes >= shingle_words)
    if len(full):
        begin, count = words.starts[full], sizes[full] - shingle_words + 1
        # The gaps between the texts' runs are summed too, and left out.
        cuts = np.stack([begin, begin + count], axis=1).ravel()
        cuts = cuts[cuts < n]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), cuts)[::2]
            out[full] |= (2 * ones.astype(np.int64) > count).astype(np.uint64) << np.uint64(bit)
    return out


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that halves ``points`` best, if any splits them."""
    step = max(1, len(points) // 1000)
    some = points[::step]
    tried = points[:: max(1, len(points) // 8)][:8]
    spread = [(np.bitwise_count(some ^ v).std(), i) for i, v in enumerate(tried)]
    vantage = tried[max(spread)[1]]
    far = np.bitwise_count(points ^ vantage)
    middle = min(int(np.median(far)), int(far.max()) - 1)
    return (vantage, middle) if middle >= far.min() else None


def _sides(points: np.ndarray, vantage: np.uint64, middle: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points to look up inside and which outside the boundary."""
    far = np.bitwise_count(points ^ vantage).astype(np.int64)
    return far <= middle + radius, far > middle - radius


def _leaf_links(points: np.ndarray, queries: np.ndarray, radius: int) -> list[np.ndarray]:
    """Links that join whatever lies within ``radius``.

    There is one per fingerprint, and one for each group that a later block of
    queries finds to belong to another.
    """
    links, step = [], max(1, _BLOCK // len(points))
    group = np.arange(len(points))
    for i in range(0, len(queries), step):
        block = queries[i : i + step]
        near = np.bitwise_count(block[:, None] ^ points[None, :]) <= radius
        some = near.sum(axis=1) > 0
        block, near = block[some], near[some]
        if not len(block):
            continue
        before = group
        while True:  # points that share a query take the least group among them
            least = np.where(near, group, len(points)).min(axis=1)
            joined = np.minimum(group, np.where(near, least[:, None], len(points)).min(axis=0))
            joined = joined[joined]
            if (joined == group).all():
                break
            group = joined
        links.append(np.stack([block, points[least]], axis=1))
        moved = before != group  # the rest of their old group comes along
        links.append(np.stack([points[before[moved]], points[group[moved]]], axis=1))
    links.append(np.stack([points, points[group]], axis=1))
    return links


def near_links(points: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Pairs that connect each query with the points within ``radius`` of it."""
    found, todo = [np.empty((0, 2), np.uint64)], [(points, queries)]
    while todo:
        points, queries = todo.pop()
        if not len(points) or not len(queries):
            continue
        split = _split(points) if len(points) > _LEAF else None
        if split is None:
            found += [x[x[:, 0] != x[:, 1]] for x in _leaf_links(points, queries, radius)]
            continue
        inside = _sides(points, *split, 0)[0]
        near, far = _sides(queries, *split, radius)
        todo += [(points[inside], queries[near]), (points[~inside], queries[far])]
    return np.unique(np.concatenate(found), axis=0)


def _top_tree(sample: np.ndarray, depth: int) -> dict[int, tuple[np.uint64, int]]:
    """Splits of the upper levels by node number; node ``i`` has children 2i and 2i + 1."""
    tree, todo = {}, [(1, sample, depth)]
    while todo:
        node, points, left = todo.pop()
        if left and len(points) > 1 and (split := _split(points)):
            tree[node] = split
            inside = _sides(points, *split, 0)[0]
            todo += [(2 * node, points[inside], left - 1), (2 * node + 1, points[~inside], left - 1)]
    return tree


def fingerprint_groups(
    fingerprints: DataFrame,
    radius: int,
    levels: int = 3,
    shard_rows: int = 4_000_000,
    sample_rows: int = 8_192,
) -> DataFrame:
    """``fingerprint, group`` for fingerprints linked to others within ``radius`` bits.

    ``fingerprints`` has a bigint column ``fingerprint`` without repeats. They are
    split into ``2 ** levels`` shards, or more if one would exceed ``shard_rows``:
    each level sends those near its boundary to both sides, so few are best. The
    splits between shards come from a sample of at most ``sample_rows``, which
    sets how even the shards are and no result.
    """
    n = fingerprints.count()
    depth = max(levels, math.ceil(math.log2(max(1, n) / shard_rows)))
    sample = fingerprints.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(sample_rows).collect()
    tree = _top_tree(np.array([r[0] for r in sample], np.int64).view(np.uint64), depth)

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = batch.column(0).to_numpy().view(np.uint64)
        rows, todo = [], [(1, np.arange(len(points)), np.ones(len(points), bool))]
        while todo:
            node, at, home = todo.pop()
            if node not in tree:
                rows.append((np.full(len(at), node), points[at].view(np.int64), home))
                continue
            inside = _sides(points[at], *tree[node], 0)[0]
            near, far = _sides(points[at], *tree[node], radius)
            todo += [(2 * node, at[near], (home & inside)[near]), (2 * node + 1, at[far], (home & ~inside)[far])]
        shard, point, home = (np.concatenate(x) for x in zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(shard), pa.array(point), pa.array(home)], ["shard", "fingerprint", "home"]
        )

    def link(table: pa.Table) -> pa.Table:
        all_points = table["fingerprint"].to_numpy().view(np.uint64)
        own = all_points[table["home"].to_numpy()]
        links = near_links(own, all_points, radius).view(np.int64)
        return pa.table({"a": links[:, 0].copy(), "b": links[:, 1].copy()})

    links = (
        map_batches(fingerprints.select("fingerprint"), deal, "shard bigint, fingerprint bigint, home boolean")
        .groupBy("shard")
        .applyInArrow(link, "a bigint, b bigint")
    )
    return connected_components(cut_lineage(links, "links")).withColumnsRenamed({"node": "fingerprint", "component": "group"})


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Each document's fingerprint and the least ``doc_id`` it is linked to, directly or not.

    Returns ``doc_id, fingerprint, component_id``. Texts whose fingerprints
    differ in at most ``radius`` bits are linked. Texts without words, null ones
    included, have fingerprint 0 and are linked like any other. A document alone
    is its own component. Repeated rows stay; a null ``doc_id`` takes part in no
    minimum.
    """

    def fingerprint(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = text_fingerprints(pc.fill_null(batch.column(1), ""), shingle_words)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"]
        )

    marked = cut_lineage(
        map_batches(
            docs.select(F.col("doc_id").cast("bigint"), F.col("text")),
            fingerprint,
            "doc_id bigint, fingerprint bigint",
            text_parts,
        ),
        "fingerprints",
    )
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    groups = distinct.join(fingerprint_groups(distinct, radius), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("group", "fingerprint").alias("group")
    )
    least = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(least, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

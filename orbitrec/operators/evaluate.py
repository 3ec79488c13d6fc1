"""Exact ranking metrics: training loss, holdout ranks and scores, top-k lists.

Factor tables are ``(id, features)`` and must already hold only usable
vectors (see ``factors.valid_factors``); the item table is the catalogue that
ranks are counted against. ``d(u, j)`` is the squared Euclidean distance.

* Train rank of a used pair ``(u, i)``: items ``j`` the user never used with
  ``d(u, j) <= d(u, i)``. Loss: ``max(0, d(u, i) - min_j d(u, j)) *
  log2(rank + 2)``, 0 when the user used every item. Lower is better.
* Holdout rank of a held-out item: items outside the user's training and
  held-out lists with ``d(u, j) <= d(u, i)``, zero-based, ties against it.
  A user's score is the mean of ``1 / log2(rank + 2)`` over held-out entries;
  the holdout score is the mean over users. Higher is better. It is not NDCG:
  there is no cutoff or ideal divisor, and held-out items do not compete
  with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitrec.functions.vectors import sq_dist
from orbitrec.operators.ranking import DEFAULT_MAX_BROADCAST_BYTES, closer_counts, nearest_items


def _model(df: DataFrame) -> list[str]:
    """The key that tells models apart, where a table holds several."""
    return ["model"] if "model" in df.columns else []


def _user_vectors(users: DataFrame) -> DataFrame:
    return users.select(*_model(users), F.col("id").alias("user_id"), F.col("features").alias("w"))


def _item_vectors(items: DataFrame) -> DataFrame:
    return items.select(*_model(items), F.col("id").alias("item_id"), F.col("features").alias("h"))


def _probe_queries(probes: DataFrame, exclude: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user: vector, excluded ids and the probes with distances.

    ``probes``: ``(user_id, item_id, d, n)``; ``exclude``: ``(user_id,
    exclude)``. A user's probe list holds distinct items, so it is bounded by
    the catalogue size.
    """
    model = _model(probes)
    grouped = probes.groupBy(*model, "user_id").agg(
        F.collect_list(F.struct(F.col("item_id"), F.col("d"), F.col("n"))).alias("_p")
    )
    return (
        grouped.join(exclude, "user_id", "inner")
        .join(_user_vectors(users), [*model, "user_id"], "inner")
        .select(
            *model,
            "user_id",
            "w",
            "exclude",
            F.col("_p").getField("item_id").alias("probe_ids"),
            F.col("_p").getField("d").alias("probe_dist"),
            F.col("_p").getField("n").alias("probe_weight"),
        )
    )


def pair_distances(pairs: DataFrame, users: DataFrame, items: DataFrame, rank: int) -> DataFrame:
    """Add ``sq_dist`` to ``(user_id, item_id, ...)`` rows with a vector on both sides.

    Pairs whose user or item has no vector are dropped (inner joins).
    """
    return (
        pairs.join(_user_vectors(users), "user_id", "inner")
        .join(_item_vectors(items), [*_model(items), "item_id"], "inner")
        .withColumn("sq_dist", sq_dist("w", "h", rank))
        .drop("w", "h")
    )


def train_pair_losses(
    interactions: DataFrame,
    users: DataFrame,
    items: DataFrame,
    rank: int,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Exact rank, worst gap and loss of every distinct training pair.

    ``interactions``: ``(user_id, item_id)`` rows. Only rows whose user and
    item both have a vector are training rows. Output ``(user_id, item_id,
    n_rows, rank, max_gap, loss)``.
    """
    pairs = interactions.groupBy("user_id", "item_id").agg(F.count("*").alias("n_rows"))
    return pair_losses(pairs, users, items, rank, max_broadcast_bytes)


def pair_losses(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    rank: int,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``train_pair_losses`` from pair counts ``(user_id, item_id, n_rows)``."""
    pairs = pairs.join(_user_vectors(users).select("user_id"), "user_id", "left_semi").join(
        _item_vectors(items).select("item_id"), "item_id", "left_semi"
    )
    with_d = pair_distances(pairs, users, items, rank).withColumnRenamed("sq_dist", "d")
    exclude = pairs.groupBy("user_id").agg(F.collect_list("item_id").alias("exclude"))
    queries = _probe_queries(with_d.select("user_id", "item_id", "d", F.col("n_rows").alias("n")), exclude, users)
    joined = closer_counts(queries, items, rank, max_broadcast_bytes).withColumnRenamed("weight", "n_rows")
    max_gap = F.when(
        F.col("min_other").isNull(), F.lit(0.0)
    ).otherwise(F.greatest(F.lit(0.0), F.col("d") - F.col("min_other")))
    return joined.select(
        "user_id",
        "item_id",
        "n_rows",
        F.col("n_closer").cast("bigint").alias("rank"),
        max_gap.alias("max_gap"),
    ).withColumn("loss", F.col("max_gap") * F.log2(F.col("rank") + F.lit(2)))


def train_loss(pair_losses: DataFrame) -> DataFrame:
    """One row: training rows (repeats counted) and the mean loss over rows."""
    return pair_losses.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        (F.sum(F.col("loss") * F.col("n_rows")) / F.sum("n_rows")).alias("train_loss"),
    )


def holdout_ranks(
    holdout: DataFrame,
    users: DataFrame,
    items: DataFrame,
    rank: int,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Zero-based exact rank of each distinct held-out item in the catalogue.

    ``holdout``: ``(user_id, train_items, test_items)``. Users without a
    vector and test items outside the catalogue are left out. Output
    ``(user_id, item_id, n_entries, rank)``; ``n_entries`` counts repeats.
    """
    entries = (
        holdout.select("user_id", F.explode("test_items").alias("item_id"))
        .groupBy("user_id", "item_id")
        .agg(F.count("*").alias("n_entries"))
    )
    with_d = pair_distances(entries, users, items, rank).withColumnRenamed("sq_dist", "d")
    exclude = holdout.select(
        "user_id",
        F.array_distinct(F.concat(F.col("train_items"), F.col("test_items"))).alias("exclude"),
    )
    model = _model(users)
    probes = with_d.select(*model, "user_id", "item_id", "d", F.col("n_entries").alias("n"))
    queries = _probe_queries(probes, exclude, users)
    counts = closer_counts(queries, items, rank, max_broadcast_bytes)
    return counts.select(
        *model, "user_id", "item_id", F.col("weight").alias("n_entries"), F.col("n_closer").cast("bigint").alias("rank")
    )


def popularity_ranks(holdout: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Rank of each held-out item if items are ordered by popularity, not by distance.

    An item's popularity is how often it occurs in ``train_items`` over all rows
    of ``holdout``. Entries, catalogue and output are as in ``holdout_ranks``: the
    rank counts the catalogue's items outside the user's lists that are at least
    as popular. That is the item's place in one order for everybody, less the
    user's own items above it, so users are never paired with the catalogue.
    """
    trained = holdout.select(F.explode("train_items").alias("item_id")).groupBy("item_id").agg(F.count("*").alias("n"))
    catalog = items.select(F.col("id").alias("item_id")).join(trained, "item_id", "left").select(
        "item_id", F.coalesce("n", F.lit(0)).alias("popularity")
    )
    # k different counts take at least k * (k - 1) / 2 entries, so this window sees few rows.
    upward = Window.orderBy(F.desc("popularity"))
    places = catalog.groupBy("popularity").agg(F.count("*").alias("n")).select(
        "popularity", F.sum("n").over(upward).alias("place")
    )
    lists = holdout.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select(
        "user_id",
        F.explode(
            F.concat(
                F.transform("train_items", lambda i: F.struct(i.alias("item_id"), F.lit(0).alias("held"))),
                F.transform("test_items", lambda i: F.struct(i.alias("item_id"), F.lit(1).alias("held"))),
            )
        ).alias("_e"),
    )
    own = lists.groupBy("user_id", "_e.item_id").agg(F.sum("_e.held").alias("n_entries")).join(catalog, "item_id")
    above = Window.partitionBy("user_id").orderBy(F.desc("popularity"))  # bounded by the catalogue
    counted = own.withColumn("own_above", F.count("*").over(above)).where(F.col("n_entries") > 0)
    return counted.join(places, "popularity").select(
        "user_id", "item_id", "n_entries", (F.col("place") - F.col("own_above")).alias("rank")
    )


def holdout_scores(ranks: DataFrame) -> DataFrame:
    """Per user: ranked entries (repeats counted) and the mean discounted gain."""
    gain = F.col("n_entries") / F.log2(F.col("rank") + F.lit(2))
    return ranks.groupBy(*_model(ranks), "user_id").agg(
        F.sum("n_entries").cast("bigint").alias("n_items"),
        (F.sum(gain) / F.sum("n_entries")).alias("score"),
    )


def holdout_summary(scores: DataFrame) -> DataFrame:
    """One row, or one for each model: scored users, ranked entries and the mean user score."""
    return scores.groupBy(*_model(scores)).agg(
        F.count("*").cast("bigint").alias("n_users"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("n_entries"),
        F.avg("score").alias("holdout_score"),
    )


def evaluate(
    holdout: DataFrame,
    users: DataFrame,
    items: DataFrame,
    rank: int,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Holdout score of a model: ``(n_users, n_entries, holdout_score)``.

    Factor tables with a ``model`` column hold several models. They are scored in
    one pass, with a row for each model that has a scored user.
    """
    return holdout_summary(holdout_scores(holdout_ranks(holdout, users, items, rank, max_broadcast_bytes)))


def recommend_top_k(
    users: DataFrame,
    items: DataFrame,
    used: DataFrame,
    rank: int,
    k: int = 10,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The ``k`` nearest items each user has not used yet.

    ``used``: ``(user_id, item_id)`` interactions. Output ``(user_id,
    position, item_id, sq_dist)``; equal distances go to the smaller id.
    """
    exclude = used.select("user_id", "item_id").distinct().groupBy("user_id").agg(
        F.collect_list("item_id").alias("exclude")
    )
    queries = _user_vectors(users).join(exclude, "user_id", "left").select(
        "user_id", "w", F.coalesce("exclude", F.array().cast("array<bigint>")).alias("exclude")
    )
    return nearest_items(queries, items, rank, k, max_broadcast_bytes)


def similar_items(
    items: DataFrame, rank: int, k: int = 10, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """The ``k`` items nearest to each item of ``items (id, features)``, without itself.

    Output ``(item_id, position, similar_id, sq_dist)``; equal distances go to the
    smaller id. Exact: every item meets the whole table, in blocks, and only the
    nearest ones leave a task.
    """
    queries = items.select(F.col("id").alias("user_id"), F.col("features").alias("w"), F.array("id").alias("exclude"))
    # The work follows the square of the table, so a small file still takes all cores.
    spread = queries.repartition(items.sparkSession.sparkContext.defaultParallelism, "user_id")
    return nearest_items(spread, items, rank, k, max_broadcast_bytes).select(
        F.col("user_id").alias("item_id"), "position", F.col("item_id").alias("similar_id"), "sq_dist"
    )

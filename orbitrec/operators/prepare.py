"""Preparation: support filter, keyed split, catalogue, histories and holdout.

Input interactions are ``(user_id, item_id)`` rows with repeats. Everything
here works from per-pair counts wherever it can: the first aggregate combines
rows map-side, so a hot user, a hot item or a pair repeated millions of times
never funnels its raw rows through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitrec.functions.randomness import u01
from orbitrec.operators.indexing import dense_index
from orbitrec.session import cut_lineage

# Occurrences of one pair are generated in chunks of this many, and the chunks
# are spread over tasks before being expanded, so a pair holding a large share
# of all rows is split across the cluster.
OCCURRENCE_CHUNK = 1 << 20


def active_users(interactions: DataFrame, min_count: int = 10) -> DataFrame:
    """Users with at least ``min_count`` rows, repeats counted: ``(user_id, n_rows)``."""
    return (
        interactions.groupBy("user_id")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") >= min_count)
    )


def popular_items(interactions: DataFrame, min_count: int = 10) -> DataFrame:
    """Items with at least ``min_count`` rows (not distinct users): ``(item_id, n_rows)``."""
    return (
        interactions.groupBy("item_id")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") >= min_count)
    )


def _supported(pairs: DataFrame, column: str, min_count: int) -> DataFrame:
    counts = pairs.groupBy(column).agg(F.sum("n").alias("n_rows"))
    return counts.where(F.col("n_rows") >= min_count).select(column)


def supported_pairs(pairs: DataFrame, min_user: int = 10, min_item: int = 10) -> DataFrame:
    """The rows of ``pairs (user_id, item_id, n)`` whose user and item have enough support.

    Both totals are taken once on the input, so this is one pass, not a k-core:
    survivors may fall below a threshold afterwards and are kept. ``pairs`` is
    read three times and should be stored. The items that qualify are written
    first: an item may have as many pairs as there are users, and Spark can split
    such an item in a join with a stored table, but not in one with an aggregate.
    """
    items = cut_lineage(_supported(pairs, "item_id", min_item), "popular-items")
    users = _supported(pairs, "user_id", min_user)
    return pairs.join(items, "item_id", "left_semi").join(users, "user_id", "left_semi").select(
        "user_id", "item_id", "n"
    )


def filter_min_support(interactions: DataFrame, min_user: int = 10, min_item: int = 10) -> DataFrame:
    """Rows whose user and item both have enough support in the unfiltered input.

    The input is read once, into a stored table of pair counts (see
    ``supported_pairs``) that gives the rows back.
    """
    return expand_pairs(supported_pairs(cut_lineage(pair_counts(interactions), "pairs"), min_user, min_item))


def support_report(pairs: DataFrame, min_user: int = 10, min_item: int = 10, n_null_rows=None) -> DataFrame:
    """One row: qualifying users and items, rows before and after the filter.

    ``pairs`` holds the ``(user_id, item_id, n)`` counts of the input, and should be stored.
    """
    n_users = _supported(pairs, "user_id", min_user).agg(F.count("*").alias("n_users"))
    n_items = _supported(pairs, "item_id", min_item).agg(F.count("*").alias("n_items"))
    before = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows_before"))
    kept = supported_pairs(pairs, min_user, min_item)
    after = kept.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows_after"))
    # Each side is a one-row aggregate, so the cross joins stay one row.
    report = n_users.crossJoin(n_items).crossJoin(before).crossJoin(after)
    if n_null_rows is not None:
        report = n_null_rows.crossJoin(report)
    return report


def pair_counts(interactions: DataFrame) -> DataFrame:
    """``(user_id, item_id, n)``: rows per distinct pair."""
    return interactions.groupBy("user_id", "item_id").agg(F.count("*").alias("n"))


def _occurrences(pairs: DataFrame) -> DataFrame:
    """One row per original row: ``(user_id, item_id, occurrence)``.

    Copies of a pair are identical, so numbering them 0..n-1 from the count is
    the same as numbering the rows themselves. Large counts are expanded in
    chunks that are first spread over tasks.
    """
    chunk = OCCURRENCE_CHUNK
    chunks = pairs.select(
        "user_id",
        "item_id",
        "n",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / chunk))).alias(
            "_chunk"
        ),
    )
    n_parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(n_parts, "user_id", "item_id", "_chunk")
    first = F.col("_chunk") * chunk
    last = F.least(F.col("n"), first + chunk) - 1
    return spread.select("user_id", "item_id", F.explode(F.sequence(first, last)).alias("occurrence"))


def _split_rows(pairs: DataFrame, weights, seed: int, fold: int) -> DataFrame:
    train_share = float(weights[0]) / float(sum(weights))
    draw = u01(int(seed) ^ int(fold), "split", F.col("user_id"), F.col("item_id"), F.col("occurrence"))
    return _occurrences(pairs).withColumn(
        "split", F.when(draw < F.lit(train_share), F.lit("train")).otherwise(F.lit("valid"))
    )


def split_interactions(
    interactions: DataFrame, weights=(80, 20), seed: int = 42, fold: int = 0
) -> DataFrame:
    """Assign every row to ``train`` or ``valid`` by a keyed hash.

    Row ``(u, i, occurrence)`` trains when ``u01(seed ^ fold, 'split', u, i,
    occurrence)`` is below the train share of the weights. The result does not
    depend on row order or partitioning; copies of a pair may land on both
    sides. Output: ``(user_id, item_id, occurrence, split)``.
    """
    rows = _split_rows(pair_counts(interactions), weights, seed, fold)
    return rows.withColumn("occurrence", F.col("occurrence").cast("int"))


def split_pairs(pairs: DataFrame, weights=(80, 20), seed: int = 42, fold: int = 0) -> DataFrame:
    """Per pair of ``pairs (user_id, item_id, n)``, how many rows train and how many are held out.

    ``(user_id, item_id, n_train, n_valid)``; the rows are split as by
    ``split_interactions``, and the aggregate combines map-side.
    """
    return _split_rows(pairs, weights, seed, fold).groupBy("user_id", "item_id").agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "valid").cast("bigint").alias("n_valid"),
    )


def split_pair_counts(
    interactions: DataFrame, weights=(80, 20), seed: int = 42, fold: int = 0
) -> DataFrame:
    """``split_pairs`` of interaction rows."""
    return split_pairs(pair_counts(interactions), weights, seed, fold)


def expand_pairs(pairs: DataFrame) -> DataFrame:
    """Rows ``(user_id, item_id)`` repeated ``n`` times, however large ``n`` is."""
    return _occurrences(pairs.where(F.col("n") > 0)).select("user_id", "item_id")


def item_catalog(train_pairs: DataFrame, item_col: str = "item_id", index_col: str = "item_idx") -> DataFrame:
    """Distinct training items with a dense 0-based index in id order."""
    return dense_index(train_pairs.select(item_col), item_col, index_col)


def _sorted_repeated(item_col: str, count_col: str):
    """Aggregate: the group's items sorted ascending, each repeated ``count``
    times. The group holds one entry per distinct item, so it is bounded by
    the catalogue size, whatever the user's row count."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(item_col), F.col(count_col))))
    return F.flatten(
        F.transform(entries, lambda e: F.array_repeat(e.getField(item_col), e.getField(count_col).cast("int")))
    )


def user_histories(interactions: DataFrame) -> DataFrame:
    """Each user's items sorted ascending, repeats kept: ``(user_id, items, n_rows)``."""
    pairs = pair_counts(interactions)
    return pairs.groupBy("user_id").agg(
        _sorted_repeated("item_id", "n").alias("items"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )


def held_out_candidates(split_pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Held-out pairs of users who also train, minus items the user trains on.

    ``(user_id, item_id, n_valid, in_catalog)``; ``in_catalog`` is false for a
    cold item that no user trains on.
    """
    train_users = split_pairs.where(F.col("n_train") > 0).select("user_id").distinct()
    held = split_pairs.where((F.col("n_valid") > 0) & (F.col("n_train") == 0))
    cat = catalog.select("item_id", F.lit(True).alias("in_catalog"))
    return (
        held.join(train_users, "user_id", "left_semi")
        .join(cat, "item_id", "left")
        .select("user_id", "item_id", "n_valid", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
    )


def cold_holdout_items(split_pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Held-out ``(user_id, item_id, n_rows)`` whose item nobody trains on."""
    return (
        held_out_candidates(split_pairs, catalog)
        .where(~F.col("in_catalog"))
        .select("user_id", "item_id", F.col("n_valid").alias("n_rows"))
    )


def build_holdout(split_pairs: DataFrame, catalog: DataFrame, cold_items: str = "drop") -> DataFrame:
    """The holdout table ``(user_id, train_items, test_items)``.

    For users with both training and held-out rows: ``train_items`` are their
    training items, ``test_items`` their held-out items that they do not
    train on and that are in the catalogue; duplicates kept, lists ascending.
    Users left without a test item are dropped. ``cold_items="error"`` fails
    the job instead of dropping a held-out item outside the catalogue.
    """
    if cold_items not in ("drop", "error"):
        raise ValueError("cold_items must be 'drop' or 'error'")
    held = held_out_candidates(split_pairs, catalog)
    if cold_items == "error":
        cold = held.where(~F.col("in_catalog")).limit(1).collect()
        if cold:
            raise ValueError(
                f"held-out item {cold[0]['item_id']} of user {cold[0]['user_id']} is not in the training catalogue"
            )
    test = held.where(F.col("in_catalog")).groupBy("user_id").agg(
        _sorted_repeated("item_id", "n_valid").alias("test_items")
    )
    train = (
        split_pairs.where(F.col("n_train") > 0)
        .groupBy("user_id")
        .agg(_sorted_repeated("item_id", "n_train").alias("train_items"))
    )
    return train.join(test, "user_id", "inner").select("user_id", "train_items", "test_items")

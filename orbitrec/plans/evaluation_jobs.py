"""Evaluation jobs: exact ranks, losses, holdout scores and top-k lists.

Factor rows count only when usable (non-null, ``rank`` finite elements); the
catalogue that ranks are counted against is the set of usable app vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrec.functions.randomness import uniform_index
from orbitrec.functions.vectors import sq_dist
from orbitrec.operators import evaluate as E
from orbitrec.operators.indexing import dense_index
from orbitrec.plans import sql_terms as Q
from orbitrec.plans.inputs import RANK, to_app_columns, usage, valid_apps, valid_users
from orbitrec.sources.tables import read_table

SEED = 42


def train_pair_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Exact rank, worst gap and loss of every used pair with usable vectors."""
    out = E.train_pair_losses(usage(spark, tables), valid_users(spark, tables), valid_apps(spark, tables), RANK)
    return to_app_columns(out)


def train_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rank-weighted training loss over all usage rows with usable vectors."""
    pairs = E.train_pair_losses(usage(spark, tables), valid_users(spark, tables), valid_apps(spark, tables), RANK)
    return E.train_loss(pairs)


def holdout_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Exact zero-based rank of every held-out app of the stored holdout."""
    holdout = read_table(spark, tables, "holdout_sets")
    out = E.holdout_ranks(holdout, valid_users(spark, tables), valid_apps(spark, tables), RANK)
    return to_app_columns(out)


def holdout_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per user, the mean discounted gain of the held-out apps' exact ranks."""
    holdout = read_table(spark, tables, "holdout_sets")
    return E.holdout_scores(E.holdout_ranks(holdout, valid_users(spark, tables), valid_apps(spark, tables), RANK))


def model_evaluate_job(spark: SparkSession, tables: str, cold_items: str = "drop") -> DataFrame:
    """Holdout score of the stored model on the stored holdout.

    ``cold_items="error"`` fails the job when a held-out app has no usable
    vector, instead of leaving that entry out.
    """
    holdout = read_table(spark, tables, "holdout_sets")
    apps = valid_apps(spark, tables)
    if cold_items == "error":
        cold = holdout_validation(spark, tables).where(F.col("issue") == "cold_test_item").limit(1).collect()
        if cold:
            raise ValueError(f"user {cold[0]['user_id']} has held-out apps without a usable vector")
    return E.evaluate(holdout, valid_users(spark, tables), apps, RANK)


def holdout_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Issues of each stored holdout row, counted: ``(user_id, issue, n)``.

    ``empty_test``, ``test_in_train`` (held-out entries also in training),
    ``cold_test_item`` (entries without a usable app vector),
    ``repeated_test_item`` (entries beyond the first of a repeated app) and
    ``no_user_vector``. Per-user work runs on the user's own lists; the only
    join against a model table is by app id, after exploding.
    """
    holdout = read_table(spark, tables, "holdout_sets")
    apps = valid_apps(spark, tables).select(F.col("id").alias("app_id"), F.lit(True).alias("_ok"))
    users = valid_users(spark, tables).select(F.col("id").alias("user_id"), F.lit(True).alias("_uok"))
    per_row = holdout.select(
        "user_id",
        F.when(F.size("test_items") == 0, 1).otherwise(0).cast("bigint").alias("empty_test"),
        F.size(F.filter("test_items", lambda x: F.array_contains(F.col("train_items"), x))).cast("bigint").alias(
            "test_in_train"
        ),
        (F.size("test_items") - F.size(F.array_distinct("test_items"))).cast("bigint").alias("repeated_test_item"),
    )
    cold = (
        holdout.select("user_id", F.explode("test_items").alias("app_id"))
        .join(apps, "app_id", "left")
        .groupBy("user_id")
        .agg(F.count_if(F.col("_ok").isNull()).cast("bigint").alias("cold_test_item"))
    )
    no_vector = holdout.select("user_id").join(users, "user_id", "left").select(
        "user_id", F.when(F.col("_uok").isNull(), 1).otherwise(0).cast("bigint").alias("no_user_vector")
    )
    wide = per_row.join(cold, "user_id", "left").join(no_vector, "user_id", "left").fillna(0)
    issues = ["empty_test", "test_in_train", "cold_test_item", "repeated_test_item", "no_user_vector"]
    stacked = wide.select(
        "user_id",
        F.explode(F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).alias("n")) for i in issues])).alias("_i"),
    ).select("user_id", "_i.issue", "_i.n")
    return stacked.where(F.col("n") > 0)


def recommend_top_k(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest apps each user of the stored model has not used yet."""
    out = E.recommend_top_k(valid_users(spark, tables), valid_apps(spark, tables), usage(spark, tables), RANK, k)
    return to_app_columns(out)


def similar_apps(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` apps nearest to each app of the stored model, for a list of similar apps."""
    return E.similar_items(valid_apps(spark, tables), RANK, k).select(
        F.col("item_id").alias("app_id"), "position", F.col("similar_id").alias("similar_app_id"), "sq_dist"
    )


def popularity_baseline_job(spark: SparkSession, tables: str) -> DataFrame:
    """Holdout score of the stored model, and of ranking apps by popularity alone.

    Both rankers meet the same users, held-out entries and catalogue, so the two
    rows tell whether the model is worth having.
    """
    holdout = read_table(spark, tables, "holdout_sets")
    users, apps = valid_users(spark, tables), valid_apps(spark, tables)
    rows = {
        "model": E.evaluate(holdout, users, apps, RANK),
        "popularity": E.holdout_summary(E.holdout_scores(E.popularity_ranks(holdout, users, apps))),
    }
    named = [scores.select(F.lit(ranker).alias("ranker"), "*") for ranker, scores in rows.items()]
    return named[0].unionByName(named[1])


def estimated_ranks(
    spark: SparkSession, tables: str, num_draws: int = 20, margin: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Sampled rank estimate of every used pair, as the trainer would estimate it.

    For each distinct usage pair ``(u, i)`` with usable vectors, ``num_draws``
    catalogue apps are drawn uniformly with replacement (keyed by the pair and
    the draw number); ``M`` counts draws ``j != i`` with ``margin + d(u, i) -
    d(u, j) >= 0`` and ``est_rank = floor(J * M / U) + 1``.
    """
    users = valid_users(spark, tables)
    apps = valid_apps(spark, tables)
    # The catalogue (bounded, so broadcast by size) carries the negatives' vectors.
    catalog = dense_index(apps.select("id"), "id", "idx").join(apps.select("id", F.col("features").alias("_h")), "id")
    n_items = catalog.count()
    pairs = usage(spark, tables).select("user_id", "item_id").distinct()
    w = users.select(F.col("id").alias("user_id"), F.col("features").alias("_w"))
    hp = apps.select(F.col("id").alias("item_id"), F.col("features").alias("_hp"))
    # Each pair meets its user's vector once, before the draws multiply it.
    with_d = pairs.join(w, "user_id").join(hp, "item_id").select(
        "user_id", "item_id", "_w", sq_dist("_w", "_hp", RANK).alias("d_pos")
    )
    slots = with_d.select(
        "user_id", "item_id", "_w", "d_pos", F.explode(F.sequence(F.lit(0), F.lit(num_draws - 1))).alias("slot")
    ).withColumn("idx", uniform_index(int(n_items), seed, "rank_draw", "user_id", "item_id", "slot"))
    scored = slots.join(catalog, "idx", "inner").select(
        "user_id", "item_id", F.col("id").alias("neg_id"),
        (F.lit(float(margin)) + F.col("d_pos") - sq_dist("_w", "_h", RANK)).alias("x"),
    )
    counted = scored.groupBy("user_id", "item_id").agg(
        F.count_if((F.col("neg_id") != F.col("item_id")) & (F.col("x") >= 0)).cast("bigint").alias("n_impostors")
    )
    est = F.expr(f"(CAST({int(n_items)} AS BIGINT) * n_impostors) div {int(num_draws)} + 1")
    return to_app_columns(counted.select("user_id", "item_id", "n_impostors", est.alias("est_rank")))


# Expected-result SQL over the input tables: what each job above returns,
# stated independently of the engine (the tests run it with DuckDB).
_VU = Q.valid_users(RANK)
_VA = Q.valid_apps(RANK)
_RANKS = Q.holdout_ranks("holdout_sets", _VU, _VA, "app_id", RANK)
_USAGE_PAIRS = f"(SELECT user_id, app_id, count(*) AS n_rows FROM {Q.usage_rows()} GROUP BY user_id, app_id)"
_LOSSES = Q.pair_losses(_USAGE_PAIRS, _VU, _VA, "app_id", RANK)

TRAIN_PAIR_LOSSES_SQL = f"SELECT * FROM {_LOSSES}"

TRAIN_LOSS_SQL = f"SELECT * FROM {Q.train_loss(_LOSSES)}"

HOLDOUT_RANKS_SQL = f"SELECT * FROM {_RANKS}"

HOLDOUT_SCORES_SQL = f"SELECT * FROM {Q.holdout_scores(_RANKS)}"

MODEL_EVALUATE_SQL = f"SELECT * FROM {Q.holdout_summary(Q.holdout_scores(_RANKS))}"

RECOMMEND_TOP_K_SQL = f"""
SELECT user_id, position, app_id, sq_dist FROM (
  SELECT u.user_id, a.app_id, {Q.sq_dist('u.features', 'a.features', RANK)} AS sq_dist,
         CAST(row_number() OVER (PARTITION BY u.user_id
              ORDER BY {Q.sq_dist('u.features', 'a.features', RANK)}, a.app_id) AS INTEGER) AS position
  FROM {_VU} u CROSS JOIN {_VA} a
  WHERE NOT EXISTS (SELECT 1 FROM {Q.usage_rows()} r WHERE r.user_id = u.user_id AND r.app_id = a.app_id))
WHERE position <= 10
"""

SIMILAR_APPS_SQL = f"""
SELECT app_id, position, similar_app_id, sq_dist FROM (
  SELECT a.app_id, b.app_id AS similar_app_id, {Q.sq_dist('a.features', 'b.features', RANK)} AS sq_dist,
         CAST(row_number() OVER (PARTITION BY a.app_id
              ORDER BY {Q.sq_dist('a.features', 'b.features', RANK)}, b.app_id) AS INTEGER) AS position
  FROM {_VA} a JOIN {_VA} b ON a.app_id <> b.app_id)
WHERE position <= 10
"""

_POPULARITY_RANKS = f"""(
  WITH n AS (SELECT app_id, count(*) AS n FROM (SELECT unnest(train_items) AS app_id FROM holdout_sets) GROUP BY app_id),
  c AS (SELECT a.app_id, coalesce(n.n, 0) AS n FROM {_VA} a LEFT JOIN n ON n.app_id = a.app_id),
  h AS (SELECT * FROM holdout_sets WHERE user_id IN (SELECT user_id FROM {_VU})),
  e AS (SELECT user_id, app_id, count(*) AS n_entries FROM (SELECT user_id, unnest(test_items) AS app_id FROM h)
        GROUP BY user_id, app_id)
  SELECT e.user_id, e.app_id, e.n_entries,
         (SELECT count(*) FROM c o WHERE o.n >= c.n AND NOT list_contains(h.train_items, o.app_id)
                                         AND NOT list_contains(h.test_items, o.app_id)) AS rank
  FROM e JOIN h ON h.user_id = e.user_id JOIN c ON c.app_id = e.app_id)"""

POPULARITY_BASELINE_SQL = f"""
SELECT 'model' AS ranker, * FROM {Q.holdout_summary(Q.holdout_scores(_RANKS))}
UNION ALL SELECT 'popularity', * FROM {Q.holdout_summary(Q.holdout_scores(_POPULARITY_RANKS))}
"""

HOLDOUT_VALIDATION_SQL = f"""
WITH h AS (SELECT * FROM holdout_sets),
w AS (
  SELECT h.user_id,
         CASE WHEN len(h.test_items) = 0 THEN 1 ELSE 0 END AS empty_test,
         len(list_filter(h.test_items, lambda x: list_contains(h.train_items, x))) AS test_in_train,
         coalesce(c.n_cold, 0) AS cold_test_item,
         len(h.test_items) - len(list_distinct(h.test_items)) AS repeated_test_item,
         CASE WHEN h.user_id IN (SELECT user_id FROM {_VU}) THEN 0 ELSE 1 END AS no_user_vector
  FROM h LEFT JOIN (SELECT user_id, count(*) FILTER (WHERE app_id NOT IN (SELECT app_id FROM {_VA})) AS n_cold
                    FROM (SELECT user_id, unnest(test_items) AS app_id FROM h) GROUP BY user_id) c
  ON c.user_id = h.user_id)
SELECT user_id, issue, n FROM (
  SELECT user_id, 'empty_test' AS issue, empty_test AS n FROM w UNION ALL
  SELECT user_id, 'test_in_train', test_in_train FROM w UNION ALL
  SELECT user_id, 'cold_test_item', cold_test_item FROM w UNION ALL
  SELECT user_id, 'repeated_test_item', repeated_test_item FROM w UNION ALL
  SELECT user_id, 'no_user_vector', no_user_vector FROM w) WHERE n > 0
"""

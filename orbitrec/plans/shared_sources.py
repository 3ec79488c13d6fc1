"""Jobs over other interaction sources: an event stream and order lines.

The same preparation and exact evaluation apply to any ``(user_id, item_id)``
interactions. ``events`` gives one interaction per event (the item is the
integer ``k`` of the JSON props); order lines give one purchase per line
(customer as user, part as item). Fixed embeddings can stand in for learned
vectors to score a slice without training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrec.operators import evaluate as E
from orbitrec.operators import prepare as P
from orbitrec.operators.factors import valid_factors
from orbitrec.plans import sql_terms as Q
from orbitrec.session import cut_lineage
from orbitrec.sources.tables import embedding_factors, events_interactions, purchase_interactions, read_table

SEED = 42
EMBEDDING_RANK = 64
USER_VEC_OFFSET = 100


def events_interactions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Events as interactions, repeats kept."""
    return events_interactions(read_table(spark, tables, "events").select("user_id", "props"))


def purchases_interactions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines as purchase interactions, repeats kept."""
    return purchase_interactions(read_table(spark, tables, "lineitem"), read_table(spark, tables, "orders"))


def purchases_support_filter(spark: SparkSession, tables: str, min_user: int = 25, min_item: int = 25) -> DataFrame:
    """One-pass support filter on purchases (thresholds 25/25 by default)."""
    return P.filter_min_support(purchases_interactions_job(spark, tables), min_user, min_item)


def _holdout(interactions: DataFrame, seed: int, fold: int) -> tuple[DataFrame, DataFrame]:
    counts = cut_lineage(P.pair_counts(interactions), "pairs")
    pairs = P.split_pairs(P.supported_pairs(counts, 10, 10), (80, 20), seed, fold)
    catalog = pairs.where(F.col("n_train") > 0).select("item_id").distinct()
    return pairs, catalog


def purchases_holdout_prepare(spark: SparkSession, tables: str, seed: int = SEED, fold: int = 0) -> DataFrame:
    """Filter purchases, split them by keyed hash and build the holdout table.

    The split's per-pair counts feed both the catalogue and the holdout, so
    they are written once rather than hashed twice.
    """
    pairs, _ = _holdout(purchases_interactions_job(spark, tables), seed, fold)
    pairs = cut_lineage(pairs, "purchase-split")
    catalog = pairs.where(F.col("n_train") > 0).select("item_id").distinct()
    return P.build_holdout(pairs, catalog)


def _event_slice(spark: SparkSession, tables: str, seed: int, fold: int):
    pairs, _ = _holdout(events_interactions_job(spark, tables), seed, fold)
    # The split feeds the catalogue, the holdout and the training rows, and the
    # catalogue is sized and collected for broadcast: write it once.
    pairs = cut_lineage(pairs, "event-split")
    catalog = pairs.where(F.col("n_train") > 0).select("item_id").distinct()
    emb = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    # Entities whose embedding is missing, short or non-finite have no vector.
    items = valid_factors(embedding_factors(emb, 0), EMBEDDING_RANK).join(
        catalog.select(F.col("item_id").alias("id")), "id", "left_semi"
    )
    users = valid_factors(embedding_factors(emb, USER_VEC_OFFSET), EMBEDDING_RANK)
    return pairs, catalog, users, items


def events_slice_holdout_score(spark: SparkSession, tables: str, seed: int = SEED, fold: int = 0) -> DataFrame:
    """Exact holdout score of fixed embeddings on the filtered, split event slice."""
    pairs, catalog, users, items = _event_slice(spark, tables, seed, fold)
    holdout = P.build_holdout(pairs, catalog)
    return E.evaluate(holdout, users, items, EMBEDDING_RANK)


def events_slice_train_loss(spark: SparkSession, tables: str, seed: int = SEED, fold: int = 0) -> DataFrame:
    """Exact rank-weighted training loss of fixed embeddings on the event slice's training rows."""
    pairs, _, users, items = _event_slice(spark, tables, seed, fold)
    train = pairs.where(F.col("n_train") > 0).select("user_id", "item_id", F.col("n_train").alias("n_rows"))
    return E.train_loss(E.pair_losses(train, users, items, EMBEDDING_RANK))


# Expected-result SQL over the input tables: what each job above returns,
# stated independently of the engine (the tests run it with DuckDB).
_EVENTS = (
    "(SELECT user_id, item_id FROM (SELECT user_id, "
    "CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS item_id FROM events) "
    "WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"
)
_PURCHASES = (
    "(SELECT o_custkey AS user_id, l_partkey AS item_id FROM lineitem JOIN orders ON l_orderkey = o_orderkey "
    "WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL)"
)


def _filtered(rows: str, min_user: int, min_item: int) -> str:
    return (
        f"(SELECT r.user_id, r.item_id FROM {rows} r "
        f"WHERE r.user_id IN (SELECT user_id FROM {rows} GROUP BY user_id HAVING count(*) >= {min_user}) "
        f"AND r.item_id IN (SELECT item_id FROM {rows} GROUP BY item_id HAVING count(*) >= {min_item}))"
    )


_EVENT_SPLIT = Q.split_rows(_filtered(_EVENTS, 10, 10), "item_id")
_EMBEDDINGS = (
    f"(SELECT vec_id, CAST(embedding AS DOUBLE[]) AS features FROM embeddings "
    f"WHERE {Q.valid('CAST(embedding AS DOUBLE[])', EMBEDDING_RANK)})"
)
_EVENT_ITEMS = (
    f"(SELECT vec_id AS item_id, features FROM {_EMBEDDINGS} "
    f"WHERE vec_id IN (SELECT item_id FROM {_EVENT_SPLIT} WHERE split = 'train'))"
)
_EVENT_USERS = f"(SELECT vec_id - 100 AS user_id, features FROM {_EMBEDDINGS})"
_EVENT_TRAIN_PAIRS = (
    f"(SELECT user_id, item_id, count(*) AS n_rows FROM {_EVENT_SPLIT} WHERE split = 'train' GROUP BY user_id, item_id)"
)

EVENTS_INTERACTIONS_SQL = f"SELECT user_id, item_id FROM {_EVENTS}"

PURCHASES_INTERACTIONS_SQL = f"SELECT user_id, item_id FROM {_PURCHASES}"

PURCHASES_SUPPORT_FILTER_SQL = f"SELECT user_id, item_id FROM {_filtered(_PURCHASES, 25, 25)}"

PURCHASES_HOLDOUT_SQL = f"SELECT * FROM {Q.holdout(Q.split_rows(_filtered(_PURCHASES, 10, 10), 'item_id'), 'item_id')}"

EVENTS_SLICE_HOLDOUT_SCORE_SQL = "SELECT * FROM " + Q.holdout_summary(
    Q.holdout_scores(Q.holdout_ranks(Q.holdout(_EVENT_SPLIT, "item_id"), _EVENT_USERS, _EVENT_ITEMS, "item_id", EMBEDDING_RANK))
)

EVENTS_SLICE_TRAIN_LOSS_SQL = "SELECT * FROM " + Q.train_loss(
    Q.pair_losses(_EVENT_TRAIN_PAIRS, _EVENT_USERS, _EVENT_ITEMS, "item_id", EMBEDDING_RANK)
)

"""Preparation jobs over the usage log: support, split, catalogue, holdout.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that persist their results (snapshots, holdout
tables) write them under a fresh folder of the shared work root named by
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrec.operators import prepare as P
from orbitrec.plans import sql_terms as Q
from orbitrec.plans.inputs import to_app_columns, usage
from orbitrec.session import cut_lineage, new_run_folder
from orbitrec.sources import storage
from orbitrec.sources.tables import read_table

SEED = 42
MIN_SUPPORT = 10


def active_users(spark: SparkSession, tables: str, min_count: int = MIN_SUPPORT) -> DataFrame:
    """Users with at least ``min_count`` usage rows, repeats counted."""
    return P.active_users(usage(spark, tables), min_count)


def popular_apps(spark: SparkSession, tables: str, min_count: int = MIN_SUPPORT) -> DataFrame:
    """Apps with at least ``min_count`` usage rows (not distinct users)."""
    return to_app_columns(P.popular_items(usage(spark, tables), min_count))


def support_report(
    spark: SparkSession, tables: str, min_user: int = MIN_SUPPORT, min_item: int = MIN_SUPPORT
) -> DataFrame:
    """One row: rows with a missing id, qualifying users and apps, rows before and after."""
    raw = read_table(spark, tables, "app_usage").select("user_id", "app_id")
    nulls = raw.agg(
        F.count_if(F.col("user_id").isNull() | F.col("app_id").isNull()).cast("bigint").alias("n_null_rows")
    )
    pairs = cut_lineage(P.pair_counts(usage(spark, tables)), "pairs")
    report = P.support_report(pairs, min_user, min_item, nulls)
    return report.withColumnRenamed("n_items", "n_apps")


def support_filter_job(
    spark: SparkSession, tables: str, min_user: int = MIN_SUPPORT, min_item: int = MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """Filter sparse users and apps in one pass and write the snapshot.

    Writes the filtered ``(user_id, item_id)`` rows to ``output`` (a fresh
    folder by default), replacing what is there, plus a one-row support report
    beside it, and returns the snapshot read back as ``(user_id, app_id)``.
    """
    out = output or new_run_folder(spark, "support-filter")
    pairs = cut_lineage(P.pair_counts(usage(spark, tables)), "pairs")
    kept = P.expand_pairs(P.supported_pairs(pairs, min_user, min_item))
    storage.save_interactions(kept, f"{out}/interactions")
    P.support_report(pairs, min_user, min_item).write.mode("overwrite").parquet(f"{out}/report")
    return to_app_columns(storage.load_interactions(spark, f"{out}/interactions"))


def split_interactions(spark: SparkSession, tables: str, seed: int = SEED, fold: int = 0) -> DataFrame:
    """Every usage row with its occurrence number and keyed 80:20 split."""
    return to_app_columns(P.split_interactions(usage(spark, tables), (80, 20), seed, fold))


def app_catalog(spark: SparkSession, tables: str, seed: int = SEED, fold: int = 0) -> DataFrame:
    """Distinct apps of the training rows with a dense 0-based index in id order.

    The training rows are those of ``holdout_prepare_job``, so an app that only
    occurs in filtered or held-out rows is not in the catalogue.
    """
    pairs = cut_lineage(_split_pairs(usage(spark, tables), seed, fold), "split-pairs")
    return to_app_columns(P.item_catalog(pairs.where(F.col("n_train") > 0)))


def user_histories(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's used apps, ascending, repeats kept, with the row count."""
    return P.user_histories(usage(spark, tables))


def _split_pairs(inter: DataFrame, seed: int, fold: int, apply_filter: bool = True) -> DataFrame:
    pairs = P.pair_counts(inter)
    if apply_filter:
        pairs = P.supported_pairs(cut_lineage(pairs, "pairs"), MIN_SUPPORT, MIN_SUPPORT)
    return P.split_pairs(pairs, (80, 20), seed, fold)


def cold_holdout_items(spark: SparkSession, tables: str, seed: int = SEED, fold: int = 0) -> DataFrame:
    """Held-out apps that no user trains on, per user, after filter and split."""
    pairs = cut_lineage(_split_pairs(usage(spark, tables), seed, fold), "split-pairs")
    catalog = pairs.where(F.col("n_train") > 0).select("item_id").distinct()
    return to_app_columns(P.cold_holdout_items(pairs, catalog))


def prepare_holdout(
    spark: SparkSession,
    interactions: DataFrame,
    output: str,
    seed: int = SEED,
    fold: int = 0,
    cold_items: str = "drop",
    apply_filter: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Filter, split and build the holdout; write both tables under ``output``.

    Returns ``(train_pairs, holdout)`` read back from storage:
    ``train_pairs`` is ``(user_id, item_id, n)`` with the training rows per
    pair, ``holdout`` the ``(user_id, train_items, test_items)`` table.
    """
    # The keyed split hashes every row; write its per-pair counts once and
    # derive the training pairs, the snapshot and the holdout from that table.
    saved = spark.read.schema("user_id bigint, item_id bigint, n_train bigint, n_valid bigint").parquet(
        _write_split(_split_pairs(interactions, seed, fold, apply_filter), f"{output}/split_pairs")
    )
    train = saved.where(F.col("n_train") > 0).select("user_id", "item_id", F.col("n_train").alias("n"))
    train.write.mode("overwrite").parquet(f"{output}/train_pairs")
    train = spark.read.schema("user_id bigint, item_id bigint, n bigint").parquet(f"{output}/train_pairs")
    storage.save_interactions(P.expand_pairs(train), f"{output}/train_snapshot")
    catalog = train.select("item_id").distinct()
    holdout = P.build_holdout(saved, catalog, cold_items)
    storage.save_holdout(holdout, f"{output}/holdout")
    return train, storage.load_holdout(spark, f"{output}/holdout")


def _write_split(pairs: DataFrame, path: str) -> str:
    pairs.select("user_id", "item_id", "n_train", "n_valid").write.mode("overwrite").parquet(path)
    return path


def holdout_prepare_job(
    spark: SparkSession, tables: str, seed: int = SEED, fold: int = 0, cold_items: str = "drop",
    output: str | None = None,
) -> DataFrame:
    """Filter the usage log, split it, and store the training snapshot and holdout."""
    out = output or new_run_folder(spark, "holdout")
    _, holdout = prepare_holdout(spark, usage(spark, tables), out, seed, fold, cold_items)
    return holdout


def interactions_snapshot_roundtrip(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the usage interactions as a snapshot (replacing content) and read them back."""
    out = output or new_run_folder(spark, "snapshot")
    storage.save_interactions(usage(spark, tables), out)
    return to_app_columns(storage.load_interactions(spark, out))


def holdout_roundtrip(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Store the holdout table (replacing content) and reload it with its schema."""
    out = output or new_run_folder(spark, "holdout-copy")
    storage.save_holdout(read_table(spark, tables, "holdout_sets"), out)
    return storage.load_holdout(spark, out)



def split_summary(spark: SparkSession, tables: str, seed: int = SEED, fold: int = 0) -> DataFrame:
    """Per side of the keyed split of the filtered usage rows: rows, pairs, users, apps.

    ``split`` is ``train`` or ``valid``; a pair counts on a side when at least
    one of its rows landed there.
    """
    pairs = cut_lineage(_split_pairs(usage(spark, tables), seed, fold), "split-pairs")
    sides = pairs.select(
        "user_id",
        "item_id",
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("n_train").alias("n")),
                F.struct(F.lit("valid").alias("split"), F.col("n_valid").alias("n")),
            )
        ).alias("_s"),
    ).select("user_id", "item_id", "_s.split", "_s.n").where(F.col("n") > 0)
    return sides.groupBy("split").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("*").alias("n_pairs"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_apps"),
    )


def holdout_summary(spark: SparkSession, tables: str, seed: int = SEED, fold: int = 0) -> DataFrame:
    """What the holdout build kept and dropped, in one row.

    ``n_users`` holdout rows, ``n_train_entries`` and ``n_test_entries`` (list
    lengths summed), ``n_dropped_in_train`` held-out rows whose app the user
    trains on, ``n_dropped_cold`` held-out rows of apps nobody trains on, and
    ``n_users_without_test`` users with both kinds of rows left without a test
    app.
    """
    pairs = cut_lineage(_split_pairs(usage(spark, tables), seed, fold), "split-pairs")
    catalog = pairs.where(F.col("n_train") > 0).select("item_id").distinct()
    holdout = P.build_holdout(pairs, catalog)
    both = pairs.groupBy("user_id").agg(
        F.sum("n_train").alias("t"), F.sum("n_valid").alias("v"),
        F.sum(F.when(F.col("n_train") > 0, F.col("n_valid")).otherwise(0)).alias("in_train"),
    ).where((F.col("t") > 0) & (F.col("v") > 0))
    cold = P.cold_holdout_items(pairs, catalog).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_dropped_cold"))
    kept = holdout.agg(
        F.count("*").alias("n_users"),
        F.coalesce(F.sum(F.size("train_items")), F.lit(0)).cast("bigint").alias("n_train_entries"),
        F.coalesce(F.sum(F.size("test_items")), F.lit(0)).cast("bigint").alias("n_test_entries"),
    )
    dropped = both.agg(
        F.coalesce(F.sum("in_train"), F.lit(0)).cast("bigint").alias("n_dropped_in_train"),
        F.count("*").alias("n_users_with_both"),
    )
    # Every side is a one-row aggregate.
    row = kept.crossJoin(dropped).crossJoin(cold)
    return row.select(
        "n_users", "n_train_entries", "n_test_entries", "n_dropped_in_train",
        F.col("n_dropped_cold").cast("bigint").alias("n_dropped_cold"),
        (F.col("n_users_with_both") - F.col("n_users")).alias("n_users_without_test"),
    )

# Expected-result SQL over the input tables: what each job above returns,
# stated independently of the engine (the tests run it with DuckDB).
ACTIVE_USERS_SQL = f"SELECT user_id, count(*) AS n_rows FROM {Q.usage_rows()} GROUP BY user_id HAVING count(*) >= 10"

POPULAR_APPS_SQL = f"SELECT app_id, count(*) AS n_rows FROM {Q.usage_rows()} GROUP BY app_id HAVING count(*) >= 10"

SUPPORT_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM app_usage WHERE user_id IS NULL OR app_id IS NULL) AS n_null_rows,
       (SELECT count(*) FROM (SELECT user_id FROM {Q.usage_rows()} GROUP BY user_id HAVING count(*) >= 10)) AS n_users,
       (SELECT count(*) FROM (SELECT app_id FROM {Q.usage_rows()} GROUP BY app_id HAVING count(*) >= 10)) AS n_apps,
       (SELECT count(*) FROM {Q.usage_rows()}) AS n_rows_before,
       (SELECT count(*) FROM {Q.filtered_usage()}) AS n_rows_after
"""

SUPPORT_FILTER_SQL = f"SELECT user_id, app_id FROM {Q.filtered_usage()}"

SPLIT_INTERACTIONS_SQL = f"SELECT user_id, app_id, occurrence, split FROM {Q.split_rows(Q.usage_rows(), 'app_id')}"

APP_CATALOG_SQL = (
    f"SELECT app_id, row_number() OVER (ORDER BY app_id) - 1 AS app_idx "
    f"FROM (SELECT DISTINCT app_id FROM {Q.split_rows(Q.filtered_usage(), 'app_id')} WHERE split = 'train')"
)

USER_HISTORIES_SQL = (
    f"SELECT user_id, list_sort(list(app_id)) AS items, count(*) AS n_rows FROM {Q.usage_rows()} GROUP BY user_id"
)

COLD_HOLDOUT_ITEMS_SQL = (
    f"SELECT user_id, app_id, n_valid AS n_rows "
    f"FROM {Q.held_out(Q.split_rows(Q.filtered_usage(), 'app_id'), 'app_id')} WHERE NOT in_catalog"
)

HOLDOUT_PREPARE_SQL = f"SELECT * FROM {Q.holdout(Q.split_rows(Q.filtered_usage(), 'app_id'), 'app_id')}"

INTERACTIONS_SNAPSHOT_SQL = f"SELECT user_id, app_id FROM {Q.usage_rows()}"

HOLDOUT_ROUNDTRIP_SQL = "SELECT user_id, train_items, test_items FROM holdout_sets"

_SPLIT = Q.split_rows(Q.filtered_usage(), "app_id")

SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS n_rows, count(DISTINCT (user_id, app_id)) AS n_pairs,
       count(DISTINCT user_id) AS n_users, count(DISTINCT app_id) AS n_apps
FROM {_SPLIT} GROUP BY split
"""

HOLDOUT_SUMMARY_SQL = f"""
WITH s AS {_SPLIT}, h AS {Q.holdout(_SPLIT, 'app_id')}, c AS {Q.held_out(_SPLIT, 'app_id')},
pair AS (SELECT user_id, app_id, count(*) FILTER (WHERE split = 'train') AS t, count(*) FILTER (WHERE split = 'valid') AS v
         FROM s GROUP BY user_id, app_id),
u AS (SELECT user_id, sum(t) AS t, sum(v) AS v, sum(CASE WHEN t > 0 THEN v ELSE 0 END) AS in_train
      FROM pair GROUP BY user_id HAVING sum(t) > 0 AND sum(v) > 0)
SELECT (SELECT count(*) FROM h) AS n_users,
       (SELECT coalesce(sum(len(train_items)), 0) FROM h) AS n_train_entries,
       (SELECT coalesce(sum(len(test_items)), 0) FROM h) AS n_test_entries,
       (SELECT coalesce(sum(in_train), 0) FROM u) AS n_dropped_in_train,
       (SELECT coalesce(sum(n_valid), 0) FROM c WHERE NOT in_catalog) AS n_dropped_cold,
       (SELECT count(*) FROM u) - (SELECT count(*) FROM h) AS n_users_without_test
"""

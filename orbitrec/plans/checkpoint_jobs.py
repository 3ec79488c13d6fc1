"""Jobs over the stored epoch checkpoints of several training runs.

A save that was cut short leaves a checkpoint without its step counter or with
fewer vectors than the others of its run. Such checkpoints can't be resumed or
compared with the rest, so the jobs tell them apart first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitrec.functions.vectors import is_valid_vector
from orbitrec.operators import evaluate as E
from orbitrec.operators.factors import valid_factors
from orbitrec.plans import sql_terms as Q
from orbitrec.plans.inputs import RANK
from orbitrec.session import new_run_folder
from orbitrec.sources import storage
from orbitrec.sources.tables import read_table


def checkpoint_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Every checkpoint with its step counter and the rows stored for it.

    ``n_unusable`` counts vectors that a resumed run would skip. A run always
    saves all its users and apps, so ``is_complete`` asks for a step counter and
    for as many rows on both sides as the run's largest checkpoint has.
    """
    sides = {"checkpoint_users": "n_users", "checkpoint_apps": "n_apps"}
    rows = [
        read_table(spark, tables, table).select("checkpoint_id", F.lit(name).alias("side"), "features")
        for table, name in sides.items()
    ]
    counts = rows[0].unionByName(rows[1]).groupBy("checkpoint_id").agg(
        *(F.count_if(F.col("side") == name).alias(name) for name in sides.values()),
        F.count_if(~is_valid_vector("features", RANK)).alias("n_unusable"),
    )
    listed = read_table(spark, tables, "checkpoints").join(counts, "checkpoint_id", "left").fillna(
        0, ["n_users", "n_apps", "n_unusable"]
    )
    run = Window.partitionBy("run_name")  # a run has one checkpoint for each epoch, and a few repeated ones
    whole = F.col("steps_done").isNotNull()
    for name in sides.values():
        whole = whole & (F.col(name) > 0) & (F.col(name) == F.max(name).over(run))
    return listed.select(
        "checkpoint_id", "run_name", "epoch", "steps_done", "saved_at", "n_users", "n_apps", "n_unusable",
        whole.alias("is_complete"),
    )


def checkpoint_selection_job(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Score every complete checkpoint on the stored holdout and choose each run's best.

    A checkpoint's catalogue is its own usable apps. Scores within 1e-9 of the
    run's best count as equal; then the earliest epoch, the latest save and the
    smallest id win. Writes each chosen checkpoint as a model to
    ``folder/<checkpoint id>``; the checkpoints are only read.
    """
    out = folder or new_run_folder(spark, "selection")
    complete = checkpoint_inventory(spark, tables).where("is_complete").collect()
    holdout = read_table(spark, tables, "holdout_sets")

    def sides(*checkpoint_ids: int) -> list[DataFrame]:
        return [
            valid_factors(
                read_table(spark, tables, table).where(F.col("checkpoint_id").isin(*checkpoint_ids)).select(
                    F.col("checkpoint_id").alias("model"), F.col(id_column).alias("id"), "features", "grad_sq_sum"
                ),
                RANK,
            )
            for table, id_column in (("checkpoint_users", "user_id"), ("checkpoint_apps", "app_id"))
        ]

    # All checkpoints in one pass, each with a catalogue of its own.
    scores = {s["model"]: s for s in E.evaluate(holdout, *sides(*(c["checkpoint_id"] for c in complete)), RANK).collect()}
    unscored = {"n_users": 0, "n_entries": 0, "holdout_score": None}
    scored = [(c, scores.get(c["checkpoint_id"], unscored)) for c in complete]
    chosen = set()
    for run in {c["run_name"] for c in complete}:
        of_run = [(c, s["holdout_score"]) for c, s in scored if c["run_name"] == run and s["holdout_score"] is not None]
        if of_run:
            best = max(score for _, score in of_run)
            equal = [c for c, score in of_run if best - score <= 1e-9]
            first = min(equal, key=lambda c: (c["epoch"], -c["saved_at"].timestamp(), c["checkpoint_id"]))
            chosen.add(first["checkpoint_id"])
    settings = read_table(spark, tables, "model_settings").limit(1)
    for c in complete:
        if c["checkpoint_id"] in chosen:
            row = settings.withColumns({
                "model_name": F.lit(c["run_name"]),
                "epochs_done": F.lit(c["epoch"]).cast("int"),
                "steps_done": F.lit(c["steps_done"]).cast("bigint"),
                "saved_at": F.lit(c["saved_at"]),
            })
            users, apps = (side.drop("model") for side in sides(c["checkpoint_id"]))
            storage.save_model(users, apps, row, f"{out}/{c['checkpoint_id']}")
    return spark.createDataFrame(
        [
            (c["checkpoint_id"], c["run_name"], c["epoch"], s["n_users"], s["n_entries"], s["holdout_score"],
             c["checkpoint_id"] in chosen)
            for c, s in scored
        ],
        "checkpoint_id bigint, run_name string, epoch int, n_users bigint, n_entries bigint, holdout_score double, "
        "is_chosen boolean",
    )


# Expected-result SQL over the input tables, as the tests run it with DuckDB.
CHECKPOINT_INVENTORY_SQL = f"""
WITH u AS (SELECT checkpoint_id, count(*) AS n, count(*) FILTER (WHERE NOT {Q.valid('features', RANK)}) AS bad
           FROM checkpoint_users GROUP BY checkpoint_id),
a AS (SELECT checkpoint_id, count(*) AS n, count(*) FILTER (WHERE NOT {Q.valid('features', RANK)}) AS bad
      FROM checkpoint_apps GROUP BY checkpoint_id),
c AS (SELECT k.checkpoint_id, k.run_name, k.epoch, k.steps_done, k.saved_at, coalesce(u.n, 0) AS n_users,
             coalesce(a.n, 0) AS n_apps, coalesce(u.bad, 0) + coalesce(a.bad, 0) AS n_unusable
      FROM checkpoints k LEFT JOIN u ON u.checkpoint_id = k.checkpoint_id LEFT JOIN a ON a.checkpoint_id = k.checkpoint_id)
SELECT c.*, steps_done IS NOT NULL AND n_users > 0 AND n_apps > 0
            AND n_users = (SELECT max(n_users) FROM c o WHERE o.run_name = c.run_name)
            AND n_apps = (SELECT max(n_apps) FROM c o WHERE o.run_name = c.run_name) AS is_complete
FROM c
"""

# Users, entries and score of every complete checkpoint, by comparing all apps.
_CHECKPOINT_SCORES = f"""(
  WITH k AS (SELECT * FROM ({CHECKPOINT_INVENTORY_SQL}) WHERE is_complete),
  vu AS (SELECT * FROM checkpoint_users WHERE {Q.valid('features', RANK)}),
  va AS (SELECT * FROM checkpoint_apps WHERE {Q.valid('features', RANK)}),
  d AS (SELECT u.checkpoint_id, h.user_id, a.app_id, {Q.sq_dist('u.features', 'a.features', RANK)} AS d,
               len(list_filter(h.test_items, lambda x: x = a.app_id)) AS n_entries,
               NOT list_contains(h.train_items, a.app_id) AND NOT list_contains(h.test_items, a.app_id) AS other
        FROM holdout_sets h JOIN vu u ON u.user_id = h.user_id JOIN va a ON a.checkpoint_id = u.checkpoint_id),
  r AS (SELECT e.checkpoint_id, e.user_id, e.n_entries, count(o.d) AS rank
        FROM d e LEFT JOIN d o ON o.other AND o.checkpoint_id = e.checkpoint_id AND o.user_id = e.user_id AND o.d <= e.d
        WHERE e.n_entries > 0 GROUP BY e.checkpoint_id, e.user_id, e.app_id, e.n_entries),
  s AS (SELECT checkpoint_id, user_id, sum(n_entries) AS n, sum(n_entries / log2(rank + 2)) / sum(n_entries) AS score
        FROM r GROUP BY checkpoint_id, user_id)
  SELECT k.*, count(s.user_id) AS n_scored, coalesce(sum(s.n), 0) AS n_entries, avg(s.score) AS holdout_score
  FROM k LEFT JOIN s ON s.checkpoint_id = k.checkpoint_id GROUP BY ALL)"""

CHECKPOINT_SELECTION_SQL = f"""
WITH s AS {_CHECKPOINT_SCORES},
o AS (SELECT *, max(holdout_score) OVER (PARTITION BY run_name) AS best FROM s),
p AS (SELECT *, holdout_score IS NOT NULL AND best - holdout_score <= 1e-9 AS equal FROM o),
q AS (SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY equal DESC, epoch, saved_at DESC, checkpoint_id) AS place FROM p)
SELECT checkpoint_id, run_name, epoch, n_scored AS n_users, n_entries, holdout_score, equal AND place = 1 AS is_chosen FROM q
"""

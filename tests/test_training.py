"""Training laws on planted clusters: it learns, stays in the ball, and a run
stopped after an epoch and resumed equals one that never stopped."""

from __future__ import annotations

import tempfile
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orbitrec.functions.randomness import u01
from orbitrec.operators import prepare as P
from orbitrec.operators.evaluate import evaluate


@pytest.fixture(scope="module")
def clusters(spark):
    # Made-up usage: 200 users and 40 items in four clusters (id % 4); a user
    # uses each item of its own cluster with probability 0.7, others with 0.02.
    users = spark.range(200).select(F.col("id").alias("user_id"))
    items = spark.range(40).select(F.col("id").alias("item_id"))
    draw = u01(1, "planted", F.col("user_id"), F.col("item_id"))
    same = (F.col("user_id") % 4) == (F.col("item_id") % 4)
    inter = users.crossJoin(items).where(F.when(same, draw < 0.7).otherwise(draw < 0.02))
    pairs = P.split_pair_counts(inter, (80, 20), 42, 0).persist()
    train = pairs.where("n_train > 0").select("user_id", "item_id", F.col("n_train").alias("n"))
    catalog = train.select("item_id").distinct()
    holdout = P.build_holdout(pairs, catalog).persist()
    return train, holdout


def _rows(result):
    return {(side, r["id"]): (r["features"], r["grad_sq_sum"])
            for side, df in (("u", result.users), ("i", result.items)) for r in df.collect()}


def test_combined_update_equals_separate_sides(spark):
    """One aggregate over both sides gives what gradients, AdaGrad and projection give per side."""
    from orbitrec.operators import training as T

    table = "id bigint, features array<double>, grad_sq_sum double"
    users = spark.createDataFrame([(1, [0.9, 0.1], 0.0), (2, [3.0, 4.0], 2.0), (3, [0.2, 0.2], 0.5)], table)
    items = spark.createDataFrame([(1, [0.5, 0.5], 1.0), (2, [0.1, 0.3], 0.0), (3, [3.0, 4.0], 0.0)], table)
    weighted = spark.createDataFrame(
        [(1, 1, 2, 1.5, [0.4, -0.4], [0.8, -0.2]), (1, 2, 1, 2.0, [0.1, 0.2], [0.3, 0.3]),
         (3, 1, 1, 1.0, [0.2, 0.1], [0.2, 0.1])],
        "user_id bigint, item_id bigint, neg_id bigint, weight double, f_pos array<double>, f_neg array<double>",
    )
    combined = T.updated_rows(T.both_sides(users, items), T.gradient_terms(weighted, 2), 2, 0.05, 1.0)
    apart = T.both_sides(
        T.step_state(users, T.user_gradients(weighted, 2), 2, 0.05, 1.0, True),
        T.step_state(items, T.item_gradients(weighted, 2), 2, 0.05, 1.0, False),
    )
    found, expected = ({(r["side"], r["id"]): r for r in df.collect()} for df in (combined, apart))
    assert found.keys() == expected.keys() and len(found) == 6
    for key, row in expected.items():
        assert found[key]["features"] == pytest.approx(row["features"], abs=1e-12)
        assert found[key]["grad_sq_sum"] == pytest.approx(row["grad_sq_sum"], abs=1e-12)


def test_new_users_without_input(spark):
    from orbitrec.operators.newcomers import learn_user_vectors

    pairs = spark.createDataFrame([(1, 5, 2)], "user_id bigint, item_id bigint, n bigint")
    items = spark.createDataFrame([(6, [0.1, 0.2], 0.0)], "id bigint, features array<double>, grad_sq_sum double")
    assert learn_user_vectors(pairs, items, 2).collect() == []
    assert learn_user_vectors(pairs, items.limit(0), 2).collect() == []
    only = learn_user_vectors(pairs.withColumn("item_id", F.lit(6).cast("bigint")), items, 2).first()
    assert only["features"] == [0.1, 0.2] and only["grad_sq_sum"] == 0

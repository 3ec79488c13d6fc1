"""Golden cases for the operators, on small tables built inside each test.

The expected values are worked out by hand from the formulas: ties are real
because every distance below is exact in binary.
"""

from __future__ import annotations

import math
import os
import tempfile
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.functions.randomness import u01
from orbitrec.operators import evaluate as E
from orbitrec.operators import factors as FA
from orbitrec.operators import prepare as P
from orbitrec.operators import training as T
from orbitrec.sources.tables import events_interactions
from orbitrec.sources.text import read_text_interactions


def pairs_df(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint")


def factors_df(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v], 0.0) for i, v in rows],
                                 "id bigint, features array<double>, grad_sq_sum double")


def test_u01_known_value(spark):
    got = spark.range(1).select(u01(42, "split", F.lit(1), F.lit(10)).alias("u")).collect()[0]["u"]
    assert got == 681294687350695 / 2**52 == pytest.approx(0.1512778096903078, abs=0)


def test_text_interactions_by_position(spark):
    # Made-up export lines: stamp field, user, item, optional extras.
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "part.txt"), "w") as f:
        f.write("a|1|10\nb|1|11|extra\ne|-1|4\n")
    rows = sorted(tuple(r) for r in read_text_interactions(spark, folder).collect())
    assert rows == [(-1, 4), (1, 10), (1, 11)]
    comma = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(comma, "part.txt"), "w") as f:
        f.write("x,7,70\n")
    assert [tuple(r) for r in read_text_interactions(spark, comma, sep=",").collect()] == [(7, 70)]


@pytest.mark.parametrize("bad", ["c|2", "d|x|3", ""])
def test_text_interactions_reject_malformed(spark, bad):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "part.txt"), "w") as f:
        f.write(f"a|1|10\n{bad}\n")
    with pytest.raises(Exception):
        read_text_interactions(spark, folder).collect()


def test_support_filter_is_one_pass(spark):
    inter = pairs_df(spark, [(1, 10), (1, 11), (2, 10), (2, 12), (3, 11), (4, 13), (4, 13)])
    kept = sorted(tuple(r) for r in P.filter_min_support(inter, 2, 2).select("user_id", "item_id").collect())
    assert kept == [(1, 10), (1, 11), (2, 10), (4, 13), (4, 13)]
    report = P.support_report(P.pair_counts(inter), 2, 2).collect()[0]
    assert (report["n_users"], report["n_items"], report["n_rows_before"], report["n_rows_after"]) == (3, 3, 7, 5)


def _split_pairs(spark, train, valid):
    rows = {}
    for u, i in train:
        rows.setdefault((u, i), [0, 0])[0] += 1
    for u, i in valid:
        rows.setdefault((u, i), [0, 0])[1] += 1
    return spark.createDataFrame([(u, i, a, b) for (u, i), (a, b) in rows.items()],
                                 "user_id bigint, item_id bigint, n_train bigint, n_valid bigint")


def test_holdout_build(spark):
    sp = _split_pairs(spark, [(1, 10), (1, 11), (2, 10), (3, 12)],
                      [(1, 10), (1, 12), (1, 12), (2, 10), (3, 99), (4, 11)])
    catalog = sp.where("n_train > 0").select("item_id").distinct()
    rows = [tuple(r) for r in P.build_holdout(sp, catalog).collect()]
    assert rows == [(1, [10, 11], [12, 12])]
    cold = [tuple(r) for r in P.cold_holdout_items(sp, catalog).collect()]
    assert cold == [(3, 99, 1)]
    with pytest.raises(ValueError):
        P.build_holdout(sp, catalog, cold_items="error")


@pytest.fixture
def plane(spark):
    users = factors_df(spark, [(1, (0, 0)), (2, (0.5, 0.5))])
    items = factors_df(spark, [(10, (0.5, 0)), (11, (0, 0.25)), (12, (0, 0.5)), (13, (1, 0)), (14, (-0.25, 0))])
    return users, items


def test_train_ranks_and_loss(spark, plane):
    users, items = plane
    inter = pairs_df(spark, [(1, 10), (2, 12), (2, 13)])
    losses = {(r["user_id"], r["item_id"]): r for r in E.train_pair_losses(inter, users, items, 2).collect()}
    assert (losses[(1, 10)]["rank"], losses[(1, 10)]["max_gap"]) == (3, 0.1875)
    assert losses[(1, 10)]["loss"] == pytest.approx(0.435361518, abs=1e-9)
    assert (losses[(2, 12)]["rank"], losses[(2, 12)]["loss"]) == (1, 0.0)
    assert (losses[(2, 13)]["rank"], losses[(2, 13)]["max_gap"], losses[(2, 13)]["loss"]) == (2, 0.25, 0.5)
    total = E.train_loss(E.train_pair_losses(inter, users, items, 2)).collect()[0]["train_loss"]
    assert total == pytest.approx(0.311787173, abs=1e-9)


def test_holdout_ranks_and_score(spark, plane):
    users, items = plane
    holdout = spark.createDataFrame([(1, [10], [12]), (2, [12, 13], [10, 14])],
                                    "user_id bigint, train_items array<bigint>, test_items array<bigint>")
    ranks = {(r["user_id"], r["item_id"]): r["rank"] for r in E.holdout_ranks(holdout, users, items, 2).collect()}
    assert ranks == {(1, 12): 2, (2, 10): 0, (2, 14): 1}
    scores = {r["user_id"]: r["score"] for r in E.holdout_scores(E.holdout_ranks(holdout, users, items, 2)).collect()}
    assert scores[1] == pytest.approx(0.5) and scores[2] == pytest.approx(0.815464877, abs=1e-9)
    summary = E.evaluate(holdout, users, items, 2).collect()[0]
    assert summary["holdout_score"] == pytest.approx(0.657732438, abs=1e-9)


def test_ranking_is_exact_when_the_catalogue_is_split(spark, plane):
    """A catalogue cut into many broadcast chunks gives the same exact ranks."""
    users, items = plane
    holdout = spark.createDataFrame([(1, [10], [12]), (2, [12, 13], [10, 14])],
                                    "user_id bigint, train_items array<bigint>, test_items array<bigint>")
    whole = sorted(tuple(r) for r in E.holdout_ranks(holdout, users, items, 2).collect())
    split = sorted(tuple(r) for r in E.holdout_ranks(holdout, users, items, 2, max_broadcast_bytes=24).collect())
    assert whole == split
    inter = pairs_df(spark, [(1, 10), (2, 12), (2, 13)])
    a = sorted(tuple(r) for r in E.train_pair_losses(inter, users, items, 2).collect())
    b = sorted(tuple(r) for r in E.train_pair_losses(inter, users, items, 2, max_broadcast_bytes=24).collect())
    assert a == b
    top_a = sorted(tuple(r) for r in E.recommend_top_k(users, items, inter, 2, 3).collect())
    top_b = sorted(tuple(r) for r in E.recommend_top_k(users, items, inter, 2, 3, max_broadcast_bytes=24).collect())
    assert top_a == top_b
    # Equal distances go to the smaller id: user 1 sees 11 and 14 at 0.0625.
    assert [r[2] for r in top_a if r[0] == 1] == [11, 14, 12]


def test_one_update(spark, plane):
    users, items = plane
    cands = spark.createDataFrame([(0, 1, 10, 4, s, n) for s, n in enumerate([11, 14, 10, 13])],
                                  "sample_id bigint, user_id bigint, item_id bigint, n_slots bigint, slot int, neg_id bigint")
    scored = T.score_triplets(cands, users, items, 2, margin=0.5)
    viol = [r["violation"] for r in scored.orderBy("slot").collect()]
    assert viol == [0.6875, 0.6875, 0.5, -0.25]
    hardest = T.hardest_negatives(scored).collect()[0]
    assert (hardest["n_impostors"], hardest["slot"], hardest["neg_id"]) == (2, 0, 11)
    weighted = T.rank_weights(T.hardest_negatives(scored), 5)
    w = weighted.collect()[0]
    assert w["est_rank"] == 3 and w["weight"] == pytest.approx(math.log2(5))
    ug = {r["id"]: r["grad"] for r in T.user_gradients(weighted, 2).collect()}
    assert ug[1] == pytest.approx([-2.321928095, 1.160964047], abs=1e-9)
    ig = {r["id"]: r["grad"] for r in T.item_gradients(weighted, 2).collect()}
    assert ig[10] == pytest.approx([2.321928095, 0.0], abs=1e-9)
    assert ig[11] == pytest.approx([0.0, -1.160964047], abs=1e-9)
    new_users = {r["id"]: r for r in T.apply_adagrad(users, T.user_gradients(weighted, 2), 2, 0.05, 1.0).collect()}
    assert new_users[1]["grad_sq_sum"] == pytest.approx(6.739187597, abs=1e-9)
    assert new_users[1]["features"] == pytest.approx([0.044721360, -0.022360680], abs=1e-9)
    new_items = {r["id"]: r for r in T.apply_adagrad(items, T.item_gradients(weighted, 2), 2, 0.05, 1.0).collect()}
    assert new_items[10]["features"] == pytest.approx([0.45, 0.0], abs=1e-12)
    assert new_items[11]["features"] == pytest.approx([0.0, 0.3], abs=1e-12)
    assert new_items[10]["grad_sq_sum"] == pytest.approx(5.391350078, abs=1e-9)
    assert new_items[11]["grad_sq_sum"] == pytest.approx(1.347837519, abs=1e-9)
    # Gradients over both sides sum to zero.
    total = [sum(g[k] for g in ug.values()) + sum(g[k] for g in ig.values()) for k in range(2)]
    assert total == pytest.approx([0.0, 0.0], abs=1e-12)


def test_factor_table_operations(spark):
    a = factors_df(spark, [(1, (1, 2))])
    b = factors_df(spark, [(1, (3, 4))])
    assert FA.combine_factors(a, b, 2, 2.0, -1.0).collect()[0]["features"] == [-1.0, 0.0]
    norm = {r["id"]: r for r in FA.normalize_factors(factors_df(spark, [(1, (3, 4)), (2, (0, 0))]), 2).collect()}
    assert norm[1]["norm"] == 5.0 and norm[1]["unit_features"] == pytest.approx([0.6, 0.8])
    assert norm[2]["unit_features"] == [0.0, 0.0]
    clipped = {r["id"]: r for r in FA.clip_factors(factors_df(spark, [(1, (3, 4)), (2, (1, 1))]), 2, 4.0).collect()}
    assert clipped[1]["features"] == pytest.approx([1.2, 1.6]) and clipped[1]["was_clipped"]
    assert clipped[2]["features"] == [1.0, 1.0] and not clipped[2]["was_clipped"]
    groups = factors_df(spark, [(1, (1, 2)), (2, (3, 4))]).withColumn("g", F.lit("x"))
    assert FA.factor_centroids(groups, "g", 2).collect()[0]["centroid"] == [2.0, 3.0]
    assert FA.dropout_factors(factors_df(spark, [(1, (3, 4))]), 1.0, 7, 2).collect()[0]["features"] == [0.0, 0.0]
    assert FA.dropout_factors(factors_df(spark, [(1, (3, 4))]), 0.0, 7, 2).collect()[0]["features"] == [3.0, 4.0]


def test_factor_issues_in_order(spark):
    # Made-up rows, each broken in one way.
    rows = [(1, None, 0.0), (2, [1.0], 0.0), (3, [1.0, float("nan")], 0.0), (4, [1.0, 2.0], -1.0), (5, [1.0, 2.0], 0.5)]
    df = spark.createDataFrame(rows, "id bigint, features array<double>, grad_sq_sum double")
    got = {r["id"]: (r["issue"], r["n_elements"]) for r in FA.factor_issues(df, 2).collect()}
    assert got == {1: ("null_features", None), 2: ("wrong_length", 1), 3: ("non_finite", 2),
                   4: ("bad_accumulator", 2), 5: (None, 2)}


def test_gradients_match_finite_differences(spark, plane):
    """User and item gradients are the derivatives of the weighted hinge term."""
    users, items = plane
    cands = spark.createDataFrame([(0, 2, 12, 3, s, n) for s, n in enumerate([10, 14, 11])],
                                  "sample_id bigint, user_id bigint, item_id bigint, n_slots bigint, slot int, neg_id bigint")
    weighted = T.rank_weights(T.hardest_negatives(T.score_triplets(cands, users, items, 2, margin=0.5)), 5).collect()[0]
    t, j = weighted["weight"], weighted["neg_id"]
    vec = {10: [0.5, 0.0], 11: [0.0, 0.25], 12: [0.0, 0.5], 13: [1.0, 0.0], 14: [-0.25, 0.0]}
    w = [0.5, 0.5]

    def loss(wv, hi, hj):
        return t * (0.5 + sum((a - b) ** 2 for a, b in zip(wv, hi)) - sum((a - b) ** 2 for a, b in zip(wv, hj)))

    def numeric(f, x, eps=1e-6):
        out = []
        for k in range(len(x)):
            up, down = list(x), list(x)
            up[k] += eps
            down[k] -= eps
            out.append((f(up) - f(down)) / (2 * eps))
        return out

    hp = T.user_gradients(spark.createDataFrame([weighted]), 2).collect()[0]["grad"]
    assert hp == pytest.approx(numeric(lambda x: loss(x, vec[12], vec[j]), w), abs=1e-6)
    ig = {r["id"]: r["grad"] for r in T.item_gradients(spark.createDataFrame([weighted]), 2).collect()}
    assert ig[12] == pytest.approx(numeric(lambda x: loss(w, x, vec[j]), vec[12]), abs=1e-6)
    assert ig[j] == pytest.approx(numeric(lambda x: loss(w, vec[12], x), vec[j]), abs=1e-6)


def test_event_props_must_be_one_json_object(spark):
    props = ['{"k": 5}', '{"k": 5} junk', "{'k': 5}", '[{"k": 5}]', '{"k": 5}, {"k": 6}', "", None]
    events = spark.createDataFrame([(i, p) for i, p in enumerate(props)], "user_id bigint, props string")
    assert [tuple(r) for r in events_interactions(events).collect()] == [(0, 5)]


def test_support_filter_with_a_hot_user_and_pair(spark):
    hot = spark.range(5000).selectExpr("1L as user_id", "if(id < 4000, 7L, id) as item_id")
    rows = hot.union(spark.range(12).selectExpr("2L", "7L"))
    kept = P.filter_min_support(rows)
    assert kept.count() == 4012
    report = P.support_report(P.pair_counts(rows)).first()
    assert (report.n_users, report.n_items, report.n_rows_before, report.n_rows_after) == (2, 1, 5012, 4012)


def test_near_ties_are_ranked_by_exact_distance(spark):
    """Distances that differ in the last digits, and many equal ones, count as they are."""
    rng = np.random.default_rng(7)
    base = rng.normal(0.3, 0.2, (40, 3))
    vectors = np.concatenate([base, base, np.nextafter(base, 1), base + 1e-9, np.nextafter(base, 0)])
    items = factors_df(spark, [(i, tuple(v)) for i, v in enumerate(vectors.tolist())])
    users = factors_df(spark, [(1, (0.25, 0.5, 0.1)), (2, (1e3, 0.0, 0.0))])
    for n_used in (2, 30):  # few probes are counted one by one, many by sorting
        used = {1: range(n_used), 2: range(10, 10 + n_used)}
        inter = pairs_df(spark, [(u, i) for u, ids in used.items() for i in ids])
        for r in E.train_pair_losses(inter, users, items, 3).collect():
            w = {1: (0.25, 0.5, 0.1), 2: (1e3, 0.0, 0.0)}[r["user_id"]]
            d = [(w[0] - x) ** 2 + (w[1] - y) ** 2 + (w[2] - z) ** 2 for x, y, z in vectors.tolist()]
            others = [d[i] for i in range(len(d)) if i not in used[r["user_id"]]]
            assert r["rank"] == sum(o <= d[r["item_id"]] for o in others)
            assert r["max_gap"] == max(0.0, d[r["item_id"]] - min(others))


def test_ranking_keeps_the_catalogue_out_of_the_driver(spark, plane, monkeypatch):
    users, items = plane
    holdout = spark.createDataFrame([(1, [10], [12])], "user_id bigint, train_items array<bigint>, test_items array<bigint>")

    def fail(*_):
        raise AssertionError("a whole table went to the driver")

    monkeypatch.setattr(type(items), "toPandas", fail)
    assert [r["rank"] for r in E.holdout_ranks(holdout, users, items, 2).collect()] == [2]


def test_several_models_are_scored_in_one_pass(spark, plane):
    """Each model has its own vectors and catalogue; one without items has no score."""
    users, items = plane
    holdout = spark.createDataFrame([(1, [10], [12]), (2, [12, 13], [10, 14])],
                                    "user_id bigint, train_items array<bigint>, test_items array<bigint>")
    models = {5: (users, items), 6: (users.where("id = 1"), items.where("id != 14")), 7: (users, items.where("id < 0"))}
    both = [
        reduce(DataFrame.unionByName, (sides[k].withColumn("model", F.lit(m).cast("bigint")) for m, sides in models.items()))
        for k in (0, 1)
    ]
    for size in (E.DEFAULT_MAX_BROADCAST_BYTES, 24):
        found = {r["model"]: r["holdout_score"] for r in E.evaluate(holdout, *both, 2, size).collect()}
        assert found == {m: E.evaluate(holdout, *models[m], 2).first()["holdout_score"] for m in (5, 6)}

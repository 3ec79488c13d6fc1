"""Laws of the randomised and multi-step jobs, checked against brute force."""

from __future__ import annotations

import math

import numpy as np

from orbitrec.plans import draw_jobs, evaluation_jobs, inputs


def test_estimated_ranks_against_exact_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    users = {r["id"]: np.array(r["features"]) for r in inputs.valid_users(spark, tables).collect()}
    apps = {r["id"]: np.array(r["features"]) for r in inputs.valid_apps(spark, tables).collect()}
    ids = np.array(sorted(apps))
    mat = np.array([apps[i] for i in ids])
    n_items, draws = len(ids), 20
    rows = evaluation_jobs.estimated_ranks(spark, tables).collect()
    assert rows
    drift, var = 0.0, 0.0
    for r in rows:
        w = users[r["user_id"]]
        d_all = ((mat - w) ** 2).sum(axis=1)
        d_pos = ((apps[r["app_id"]] - w) ** 2).sum()
        c = int(((1.0 + d_pos - d_all >= 0) & (ids != r["app_id"])).sum())
        p = c / n_items
        drift += r["n_impostors"] - draws * p
        var += draws * p * (1 - p)
        assert 0 <= r["n_impostors"] <= draws
        assert r["est_rank"] == n_items * r["n_impostors"] // draws + 1
    assert abs(drift) <= 5 * math.sqrt(var) + 1e-9


def test_dropout_scoring_laws(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    plain = {(r["sample_id"], r["slot"]): r for r in draw_jobs.score_triplets(spark, tables).collect()}
    users = {r["id"]: np.array(r["features"]) for r in inputs.valid_users(spark, tables).collect()}
    apps = {r["id"]: np.array(r["features"]) for r in inputs.valid_apps(spark, tables).collect()}
    rows = draw_jobs.score_triplets_dropout(spark, tables).collect()
    assert {(r["sample_id"], r["slot"]) for r in rows} == set(plain)
    f_pos_by_sample, zeroed, nonzero = {}, 0, 0
    for r in rows:
        base = plain[(r["sample_id"], r["slot"])]
        w = users[base["user_id"]]
        pos = w - apps[base["app_id"]]
        neg = w - apps[base["neg_app_id"]]
        assert all(f in (0.0, x) for f, x in zip(r["f_neg"], neg))
        assert all(f in (0.0, x) for f, x in zip(r["f_pos"], pos))
        f_pos_by_sample.setdefault(r["sample_id"], set()).add(tuple(r["f_pos"]))
        violation = 1.0 + sum(x * x for x in r["f_pos"]) - sum(x * x for x in r["f_neg"])
        assert abs(violation - r["violation"]) <= 1e-12
        nonzero += sum(1 for x in neg if x != 0)
        zeroed += sum(1 for f, x in zip(r["f_neg"], neg) if x != 0 and f == 0)
    assert all(len(v) == 1 for v in f_pos_by_sample.values())
    for sample, (f_pos,) in ((k, tuple(v)) for k, v in f_pos_by_sample.items()):
        base = next(b for (s, _), b in plain.items() if s == sample)
        pos = users[base["user_id"]] - apps[base["app_id"]]
        nonzero += sum(1 for x in pos if x != 0)
        zeroed += sum(1 for f, x in zip(f_pos, pos) if x != 0 and f == 0)
    p = 0.05
    assert abs(zeroed / nonzero - p) <= 5 * math.sqrt(p * (1 - p) / nonzero)


def test_replay_laws(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    settings = inputs.model_settings(spark, tables)
    before = {("user", r["id"]): r for r in inputs.valid_users(spark, tables).collect()}
    before.update({("app", r["id"]): r for r in inputs.valid_apps(spark, tables).collect()})
    after = {(r["side"], r["id"]): r for r in draw_jobs.replay_training_steps(spark, tables).collect()}
    assert after.keys() == before.keys()
    one = {(r["side"], r["id"]): r for r in draw_jobs.train_step_from_draws(spark, tables).collect()}
    for key, r in after.items():
        assert r["grad_sq_sum"] >= one[key]["grad_sq_sum"] - 1e-12 >= before[key]["grad_sq_sum"] - 1e-12
        if key[0] == "user":
            assert sum(x * x for x in r["features"]) <= settings.max_sq_norm + 1e-9
        elif r["grad_sq_sum"] == before[key]["grad_sq_sum"]:
            assert r["features"] == before[key]["features"]

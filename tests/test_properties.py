"""Properties that hold whatever the partitioning, plus the statistical laws
of the randomised operators."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from orbitrec.operators import factors as FA
from orbitrec.operators import prepare as P
from orbitrec.plans import inputs


def test_split_independent_of_partitioning(spark, data_dir):
    inter = inputs.usage(spark, f"{data_dir}/sf0.001")
    a = sorted(tuple(r) for r in P.split_interactions(inter).collect())
    b = sorted(tuple(r) for r in P.split_interactions(inter.repartition(3).orderBy(F.rand(5))).collect())
    assert a == b
    assert len(a) == inter.count()


def test_dropout_share(spark, data_dir):
    users = inputs.valid_users(spark, f"{data_dir}/sf0.01")
    p = 0.05
    before = {r["id"]: r["features"] for r in users.collect()}
    after = {r["id"]: r["features"] for r in FA.dropout_factors(users, p, 11, 10).collect()}
    nonzero = [(x, y) for i in before for x, y in zip(before[i], after[i]) if x != 0]
    dropped = sum(1 for x, y in nonzero if y == 0)
    assert all(y in (0.0, x) for x, y in nonzero)
    assert abs(dropped / len(nonzero) - p) <= 5 * math.sqrt(p * (1 - p) / len(nonzero))

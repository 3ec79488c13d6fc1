"""Factor-table operators: validation, initialisation and vector maintenance.

A factor table holds one row per entity: ``(id, features array<double>,
grad_sq_sum double)``, where ``grad_sq_sum`` is the AdaGrad accumulator (the
sum of squared norms of the entity's summed gradients). A row is usable when
``features`` is non-null with exactly ``rank`` finite elements; every
operator that computes with vectors first keeps only usable rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.functions import vectors as V
from orbitrec.functions.randomness import sql_keep_mask, sql_standard_normal

ISSUES = ("null_features", "wrong_length", "non_finite", "bad_accumulator")


def as_factors(df: DataFrame, id_col: str) -> DataFrame:
    """Rename a stored table's key column to ``id``."""
    return df.withColumnRenamed(id_col, "id")


def valid_factors(factors: DataFrame, rank: int) -> DataFrame:
    """Rows whose vector is usable: non-null, ``rank`` elements, all finite."""
    return factors.where(V.is_valid_vector("features", rank))


def factor_issues(factors: DataFrame, rank: int) -> DataFrame:
    """Add ``issue``: the first failing check, or null for a usable row.

    Order: ``null_features``, ``wrong_length``, ``non_finite`` (a null, NaN or
    infinite element), ``bad_accumulator`` (null, negative or not finite).
    """
    feats = F.col("features")
    non_finite = ~F.forall(
        feats, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    acc = F.col("grad_sq_sum")
    bad_acc = acc.isNull() | F.isnan(acc) | (F.abs(acc) == F.lit(float("inf"))) | (acc < 0)
    issue = (
        F.when(feats.isNull(), F.lit("null_features"))
        .when(F.size(feats) != rank, F.lit("wrong_length"))
        .when(non_finite, F.lit("non_finite"))
        .when(bad_acc, F.lit("bad_accumulator"))
    )
    return factors.withColumn("issue", issue).withColumn(
        "n_elements", F.when(feats.isNotNull(), F.size(feats)).cast("int")
    )


def init_factors(
    ids: DataFrame,
    rank: int,
    seed: int,
    side: str,
    mean: float = 0.08,
    std: float = 0.03,
) -> DataFrame:
    """One Gaussian vector per distinct id, unclipped, with a zero accumulator.

    Coordinate ``k`` of entity ``id`` is ``mean + std * z`` where ``z`` is a
    Box-Muller draw keyed by ``(seed, side, id, k)``: the same seed gives the
    same vectors on any partitioning, and no two entities share draws.
    """
    distinct = ids.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
    coords = [
        f"({float(mean)!r}D + {float(std)!r}D * {sql_standard_normal(int(seed), side, 'id', str(k))})"
        for k in range(rank)
    ]
    return distinct.select(
        "id", F.expr(V.sql_array(coords)).alias("features"), F.lit(0.0).alias("grad_sq_sum")
    )


def combine_factors(
    a: DataFrame, b: DataFrame | None, rank: int, wa: float = 1.0, wb: float = 1.0
) -> DataFrame:
    """``wa * a + wb * b`` for ids in both tables; ``wa * a`` when ``b`` is None."""
    if b is None:
        return a.select("id", V.scale("features", wa, rank).alias("features"))
    left = a.select("id", F.col("features").alias("_a"))
    right = b.select("id", F.col("features").alias("_b"))
    return left.join(right, "id", "inner").select("id", V.add("_a", "_b", rank, wa, wb).alias("features"))


def normalize_factors(factors: DataFrame, rank: int) -> DataFrame:
    """Add ``sq_norm``, ``norm`` and ``unit_features``; a zero vector stays zero."""
    with_norm = factors.withColumn("sq_norm", V.sq_norm("features", rank)).withColumn(
        "norm", F.sqrt("sq_norm")
    )
    unit = F.when(F.col("norm") == 0, V.zeros(rank)).otherwise(
        F.expr(V.sql_array([f"(features[{k}] / norm)" for k in range(rank)]))
    )
    return with_norm.withColumn("unit_features", unit)


def clip_factors(factors: DataFrame, rank: int, max_sq_norm: float = 1.0) -> DataFrame:
    """Project vectors into the ball of squared radius ``max_sq_norm``.

    Adds ``was_clipped``. Vectors inside the ball are returned exactly.
    """
    with_sq = factors.select("*", V.sq_norm("features", rank).alias("_sq"))
    return with_sq.select(
        *[c for c in factors.columns if c != "features"],
        V.clip_to_ball("features", "_sq", max_sq_norm, rank).alias("features"),
        (F.col("_sq") > F.lit(float(max_sq_norm))).alias("was_clipped"),
    )


def factor_centroids(factors: DataFrame, by: str, rank: int) -> DataFrame:
    """Element-wise mean vector per group: ``(by, n, centroid)``.

    A plain per-coordinate average, so the aggregate combines map-side and a
    large group costs no more than a small one.
    """
    return factors.groupBy(by).agg(
        F.count("*").alias("n"),
        V.element_means("features", rank).alias("centroid"),
    )


def dropout_factors(factors: DataFrame, p: float, seed: int, rank: int, tag: str = "dropout") -> DataFrame:
    """Zero each coordinate independently with probability ``p``; no rescaling.

    The draw for coordinate ``k`` of entity ``id`` is keyed by ``(seed, tag,
    id, k)``, so the result is reproducible on any partitioning.
    """
    if p <= 0:
        return factors
    masked = [f"(features[{k}] * {sql_keep_mask(p, int(seed), tag, 'id', str(k))})" for k in range(rank)]
    return factors.withColumn("features", F.expr(V.sql_array(masked)))


def factor_drift(latest: DataFrame, earlier: DataFrame, rank: int) -> DataFrame:
    """How far each vector moved and how much its accumulator grew."""
    a = latest.select("id", F.col("features").alias("_a"), F.col("grad_sq_sum").alias("_ga"))
    b = earlier.select("id", F.col("features").alias("_b"), F.col("grad_sq_sum").alias("_gb"))
    return (
        a.join(b, "id", "inner")
        .select(
            "id",
            V.sq_dist("_a", "_b", rank).alias("sq_shift"),
            (F.col("_ga") - F.col("_gb")).alias("grad_growth"),
        )
        .withColumn("shift", F.sqrt("sq_shift"))
        .select("id", "sq_shift", "shift", "grad_growth")
    )


def factor_norm_report(factors: DataFrame, rank: int, max_sq_norm: float = 1.0) -> DataFrame:
    """One row of counts and norm statistics for a factor table."""
    ok = V.is_valid_vector("features", rank)
    sq = F.when(ok, V.sq_norm("features", rank))
    zero = F.when(ok, F.forall("features", lambda x: x == 0))
    return factors.agg(
        F.count_if(ok).cast("bigint").alias("n_valid"),
        F.count_if(~ok).cast("bigint").alias("n_invalid"),
        F.avg(F.sqrt(sq)).alias("mean_norm"),
        F.max(sq).alias("max_sq_norm"),
        F.count_if(sq > F.lit(float(max_sq_norm))).cast("bigint").alias("n_over_bound"),
        F.count_if(zero).cast("bigint").alias("n_zero"),
        F.avg(F.when(ok, F.col("grad_sq_sum"))).alias("mean_grad_sq_sum"),
    )


def coverage(ids_in_rows: DataFrame, usable_ids: DataFrame) -> DataFrame:
    """How many ids and rows have a usable vector.

    ``ids_in_rows``: one ``id`` per usage row (repeats); ``usable_ids``: ids
    with a usable vector. Counts per id are combined before the join, so a
    hot id is one row by then.
    """
    per_id = ids_in_rows.groupBy("id").agg(F.count("*").alias("n"))
    flagged = per_id.join(usable_ids.select("id", F.lit(True).alias("_ok")), "id", "left")
    ok = F.col("_ok").isNotNull()
    return flagged.agg(
        F.count("*").cast("bigint").alias("n_ids"),
        F.count_if(ok).cast("bigint").alias("n_ids_with_vector"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0)).cast("bigint").alias("n_rows_with_vector"),
    )

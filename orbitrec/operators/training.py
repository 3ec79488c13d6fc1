"""One mini-batch step of metric learning, as DataFrame operators.

For a sample (user ``u``, positive ``i``) with ``U`` drawn negatives ``j``:

* differences ``f_pos = m * (w_u - h_i)`` and ``f_neg = m_j * (w_u - h_j)``,
  with 0/1 dropout masks ``m`` (one per sample) and ``m_j`` (one per slot);
* violation ``x_j = margin + |f_pos|^2 - |f_neg|^2``;
* impostors: slots with ``j != i`` and ``x_j >= 0`` (repeats count), ``M`` of them;
* estimated rank ``r = floor(J * M / U) + 1`` over a catalogue of ``J``
  items, and weight ``t = log2(r + 2)``;
* only the hardest negative (largest violation, earliest slot on ties)
  contributes: ``g_u += 2t (f_pos - f_neg)``, ``g_i += -2t f_pos``,
  ``g_j += 2t f_neg``;
* AdaGrad with one scalar accumulator per entity: ``G += |g|^2`` (the norm of
  the summed gradient), ``v -= eta * g / sqrt(G)`` (no step when ``G = 0``),
  then projection into the ball of squared radius ``max_sq_norm``.

Candidate rows are ``(sample_id, user_id, item_id, slot, neg_id)``; factor
tables are ``(id, features, grad_sq_sum)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.functions import vectors as V
from orbitrec.functions.randomness import sql_keep_mask


def draw_candidates(draws: DataFrame, negatives_col: str = "neg_item_ids") -> DataFrame:
    """Explode stored draws ``(sample_id, user_id, item_id, negatives)`` to one row per slot.

    Adds ``n_slots``, the number of negatives drawn for the sample.
    """
    return draws.select(
        "sample_id",
        "user_id",
        "item_id",
        F.size(negatives_col).cast("bigint").alias("n_slots"),
        F.posexplode(negatives_col).alias("slot", "neg_id"),
    ).withColumn("slot", F.col("slot").cast("int"))


def usable_candidates(candidates: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Keep samples whose user, positive and every negative have a vector.

    A sample with any missing vector is dropped entirely. The check groups
    by sample, and a sample holds a fixed number of slots.
    """
    known = items.select(F.col("id").alias("neg_id"), F.lit(True).alias("_neg_ok"))
    flagged = candidates.join(known, "neg_id", "left")
    bad_samples = flagged.where(F.col("_neg_ok").isNull()).select("sample_id").distinct()
    return (
        candidates.join(bad_samples, "sample_id", "left_anti")
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .join(items.select(F.col("id").alias("item_id")), "item_id", "left_semi")
    )


def score_triplets(
    candidates: DataFrame,
    users: DataFrame,
    items: DataFrame,
    rank: int,
    margin: float = 1.0,
    dropout: float = 0.0,
    seed: int = 0,
    step: int = 0,
) -> DataFrame:
    """Attach difference vectors and the hinge argument to every candidate slot.

    Adds ``f_pos``, ``f_neg``, ``sq_pos``, ``sq_neg`` and ``violation``.
    Without dropout ``f_pos = w - h_i`` and ``f_neg = w - h_j``. With dropout
    the sample's positive mask is keyed by ``(seed, sample_id, k)`` and each
    slot's mask by ``(seed, sample_id, slot, k)``, so every slot of a sample
    sees the same ``f_pos``; ``step`` enters the keys only when it is
    non-zero, for tables whose sample ids repeat from step to step.
    """
    keys = ["sample_id"] if not step else [str(int(step)), "sample_id"]
    w = users.select(F.col("id").alias("user_id"), F.col("features").alias("_w"))
    hp = items.select(F.col("id").alias("item_id"), F.col("features").alias("_hp"))
    hn = items.select(F.col("id").alias("neg_id"), F.col("features").alias("_hn"))
    if dropout > 0:
        # The masks are drawn into their own columns before the joins, so each
        # mask coordinate is hashed once per row rather than once per use. One
        # lambda over the coordinates keeps the generated code of a row small;
        # unrolled, it is too long for the JVM to compile and runs interpreted.
        pos_mask = sql_keep_mask(dropout, int(seed), "dropout_pos", *keys, "k")
        neg_mask = sql_keep_mask(dropout, int(seed), "dropout_neg", *keys, "slot", "k")
        coordinates = f"sequence(0, {int(rank) - 1})"
        candidates = candidates.select(
            "*",
            F.expr(f"transform({coordinates}, k -> {pos_mask})").alias("_mp"),
            F.expr(f"transform({coordinates}, k -> {neg_mask})").alias("_mn"),
        )
    joined = candidates.join(w, "user_id", "inner").join(hp, "item_id", "inner").join(hn, "neg_id", "inner")
    if dropout > 0:
        pos = [f"((_w[{k}] - _hp[{k}]) * _mp[{k}])" for k in range(rank)]
        neg = [f"((_w[{k}] - _hn[{k}]) * _mn[{k}])" for k in range(rank)]
    else:
        pos = [f"(_w[{k}] - _hp[{k}])" for k in range(rank)]
        neg = [f"(_w[{k}] - _hn[{k}])" for k in range(rank)]
    keep = [c for c in joined.columns if c not in ("_w", "_hp", "_hn", "_mp", "_mn")]
    scored = joined.select(*keep, F.expr(V.sql_array(pos)).alias("f_pos"), F.expr(V.sql_array(neg)).alias("f_neg"))
    sq_pos = V.sql_sq_norm("f_pos", rank)
    sq_neg = V.sql_sq_norm("f_neg", rank)
    return scored.select(
        "*",
        F.expr(sq_pos).alias("sq_pos"),
        F.expr(sq_neg).alias("sq_neg"),
        F.expr(f"{float(margin)!r}D + {sq_pos} - {sq_neg}").alias("violation"),
    )


def hardest_negatives(scored: DataFrame) -> DataFrame:
    """One row per sample with an impostor: the count and the hardest one.

    An impostor is a slot whose negative differs from the positive and whose
    violation is ``>= 0``. The hardest has the largest violation; equal
    violations go to the earlier slot. Samples without impostors vanish.
    Output: ``(sample_id, user_id, item_id, n_slots, slot, neg_id,
    violation, f_pos, f_neg, n_impostors)``.
    """
    impostors = scored.where((F.col("neg_id") != F.col("item_id")) & (F.col("violation") >= 0))
    best = F.max_by(
        F.struct("slot", "neg_id", "violation", "f_neg"),
        F.struct(F.col("violation"), -F.col("slot")),
    )
    grouped = impostors.groupBy("sample_id").agg(
        F.any_value("user_id").alias("user_id"),
        F.any_value("item_id").alias("item_id"),
        F.any_value("n_slots").alias("n_slots"),
        F.any_value("f_pos").alias("f_pos"),
        F.count("*").alias("n_impostors"),
        best.alias("_best"),
    )
    return grouped.select(
        "sample_id",
        "user_id",
        "item_id",
        "n_slots",
        F.col("_best.slot").alias("slot"),
        F.col("_best.neg_id").alias("neg_id"),
        F.col("_best.violation").alias("violation"),
        "f_pos",
        F.col("_best.f_neg").alias("f_neg"),
        "n_impostors",
    )


def rank_weights(hardest: DataFrame, n_items, rank_divisor=None) -> DataFrame:
    """Add ``est_rank = floor(J * M / U) + 1`` and ``weight = log2(est_rank + 2)``.

    ``n_items`` is the catalogue size ``J``; ``rank_divisor`` is ``U``, by
    default the sample's own number of slots. The product and the division
    are exact 64-bit integer arithmetic, so large catalogues cannot overflow.
    """
    divisor = "CAST(n_slots AS BIGINT)" if rank_divisor is None else f"CAST({int(rank_divisor)} AS BIGINT)"
    est = F.expr(f"(CAST({int(n_items)} AS BIGINT) * CAST(n_impostors AS BIGINT)) div {divisor} + 1")
    return hardest.withColumn("est_rank", est).withColumn(
        "weight", F.log2(F.col("est_rank").cast("double") + F.lit(2.0))
    )


def user_gradients(weighted: DataFrame, rank: int) -> DataFrame:
    """Per user, the sum over samples of ``2t (f_pos - f_neg)``: ``(id, grad, n)``."""
    g = V.sql_array([f"(2.0D * weight * (f_pos[{k}] - f_neg[{k}]))" for k in range(rank)])
    terms = weighted.select(F.col("user_id").alias("id"), F.expr(g).alias("g"))
    return _sum_gradients(terms, rank)


def item_gradients(weighted: DataFrame, rank: int) -> DataFrame:
    """Per item, over both roles: ``-2t f_pos`` as positive, ``2t f_neg`` as hardest negative."""
    pos = V.sql_array([f"(-(2.0D * weight) * f_pos[{k}])" for k in range(rank)])
    neg = V.sql_array([f"(2.0D * weight * f_neg[{k}])" for k in range(rank)])
    both = f"array(named_struct('id', item_id, 'g', {pos}), named_struct('id', neg_id, 'g', {neg}))"
    terms = weighted.select(F.explode(F.expr(both)).alias("_t")).select("_t.id", "_t.g")
    return _sum_gradients(terms, rank)


def _sum_gradients(terms: DataFrame, rank: int) -> DataFrame:
    return terms.groupBy("id").agg(
        V.element_sums("g", rank).alias("grad"),
        F.count("*").alias("n"),
    )


def both_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Two factor tables as one: ``(side, id, features, grad_sq_sum)``."""
    columns = ("id", "features", "grad_sq_sum")
    return users.select(F.lit("user").alias("side"), *columns).unionByName(
        items.select(F.lit("item").alias("side"), *columns)
    )


def _terms(weighted: DataFrame, rank: int, others: str = "") -> DataFrame:
    user = V.sql_array([f"(2.0D * weight * (f_pos[{k}] - f_neg[{k}]))" for k in range(rank)])
    pos = V.sql_array([f"(-(2.0D * weight) * f_pos[{k}])" for k in range(rank)])
    neg = V.sql_array([f"(2.0D * weight * f_neg[{k}])" for k in range(rank)])
    terms = [
        f"named_struct('side', '{side}', 'id', {entity}, 'g', {g})"
        for side, entity, g in (("user", "user_id", user), ("item", "item_id", pos), ("item", "neg_id", neg))
    ]
    every = ", ".join(terms + ([others] if others else []))
    return weighted.select(F.explode(F.expr(f"array({every})")).alias("_t")).select("_t.*")


def gradient_terms(weighted: DataFrame, rank: int) -> DataFrame:
    """Every sample's three gradients ``(side, id, g)``: user, positive, hardest negative."""
    return _terms(weighted, rank)


def step_terms(weighted: DataFrame, rank: int) -> DataFrame:
    """``gradient_terms`` and, for each sample, what the figures of its step are summed from.

    Samples count under the side ``impostors`` and their largest violations add up
    under ``violations``, both with the step as id and in the first coordinate.
    """
    rest = ", ".join(["0.0D"] * (int(rank) - 1))
    figures = ", ".join(
        f"named_struct('side', '{side}', 'id', step, 'g', array({', '.join(filter(None, (value, rest)))}))"
        for side, value in (("impostors", "1.0D"), ("violations", "violation"))
    )
    return _terms(weighted, rank, figures)


def updated_rows(
    state: DataFrame, terms: DataFrame, rank: int, learning_rate: float, max_sq_norm: float
) -> DataFrame:
    """``state`` ``(side, id, features, grad_sq_sum)`` after the gradients ``terms``.

    State and gradients meet in one aggregate, with a single shuffle and no
    join. Rows with a gradient take an AdaGrad step; those and all users are
    projected into the ball. Ids are unique within a side of ``state``. Terms of
    an id that it lacks give a new row with their plain sum as ``features``.
    """
    rows = state.select("side", "id", "features", "grad_sq_sum").unionByName(terms, allowMissingColumns=True)
    summed = rows.groupBy("side", "id").agg(
        F.any_value("features", True).alias("features"),
        F.max("grad_sq_sum").alias("grad_sq_sum"),
        F.expr(V.sql_array([f"coalesce(sum(g[{k}]), 0.0D)" for k in range(rank)])).alias("grad"),
        F.count("g").alias("n_terms"),
    )
    moved = adagrad_update(
        summed.withColumn("_before", F.coalesce("features", "grad")).withColumn("_new", F.col("features").isNull()),
        rank, learning_rate, max_sq_norm,
    )
    kept = F.col("_new") | ((F.col("n_terms") == 0) & (F.col("side") != "user"))
    return moved.select(
        "side", "id", F.when(kept, F.col("_before")).otherwise(F.col("features")).alias("features"), "grad_sq_sum"
    )


def accumulate_gradients(state: DataFrame, gradients: DataFrame, rank: int) -> DataFrame:
    """``grad_sq_sum += |g|^2`` for entities with a gradient; others keep theirs."""
    g = gradients.select("id", V.sq_norm("grad", rank).alias("_gsq"))
    return state.join(g, "id", "left").withColumn(
        "grad_sq_sum", F.col("grad_sq_sum") + F.coalesce(F.col("_gsq"), F.lit(0.0))
    ).drop("_gsq")


def adagrad_update(
    touched: DataFrame, rank: int, learning_rate: float, max_sq_norm: float
) -> DataFrame:
    """Update rows carrying ``features``, ``grad_sq_sum`` (before the step) and ``grad``.

    Returns the rows with the new ``features`` and accumulator; ``grad`` is
    dropped. The step uses the already updated accumulator.
    """
    eta = f"{float(learning_rate)!r}D"
    rest = [c for c in touched.columns if c not in ("features", "grad_sq_sum", "grad", "n")]
    step = touched.select(
        *rest, "features", "grad", F.expr(f"grad_sq_sum + {V.sql_sq_norm('grad', rank)}").alias("grad_sq_sum")
    )
    moved = V.sql_array([f"(features[{k}] - {eta} * grad[{k}] / sqrt(grad_sq_sum))" for k in range(rank)])
    moved_df = step.select(
        *rest, "grad_sq_sum", F.expr(f"CASE WHEN {V.sql_sq_norm('grad', rank)} = 0 THEN features ELSE {moved} END").alias("_v")
    ).select(*rest, "grad_sq_sum", "_v", F.expr(V.sql_sq_norm("_v", rank)).alias("_sq"))
    return moved_df.select(
        *rest, V.clip_to_ball("_v", "_sq", max_sq_norm, rank).alias("features"), "grad_sq_sum"
    )


def apply_adagrad(
    state: DataFrame, gradients: DataFrame, rank: int, learning_rate: float, max_sq_norm: float
) -> DataFrame:
    """AdaGrad step and projection for every entity with a gradient.

    Output: one row per entity with a gradient ``(id, features, grad_sq_sum)``.
    """
    touched = state.join(gradients.select("id", "grad"), "id", "inner")
    return adagrad_update(touched, rank, learning_rate, max_sq_norm).select("id", "features", "grad_sq_sum")


def step_state(
    state: DataFrame,
    gradients: DataFrame,
    rank: int,
    learning_rate: float,
    max_sq_norm: float,
    clip_untouched: bool,
) -> DataFrame:
    """The whole side after one step: updated entities plus all others.

    Others keep their vector, or are projected into the ball when
    ``clip_untouched`` (the user side).
    """
    updated = apply_adagrad(state, gradients, rank, learning_rate, max_sq_norm)
    rest = state.join(gradients.select("id"), "id", "left_anti").select("id", "features", "grad_sq_sum")
    if clip_untouched:
        rest = rest.select("id", "features", "grad_sq_sum", V.sq_norm("features", rank).alias("_sq")).select(
            "id", V.clip_to_ball("features", "_sq", max_sq_norm, rank).alias("features"), "grad_sq_sum"
        )
    return updated.unionByName(rest)

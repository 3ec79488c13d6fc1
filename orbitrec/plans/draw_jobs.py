"""Jobs over stored training draws: scoring, hardest negatives, gradients, steps.

``triplet_draws`` holds the sampled triplets of a few mini-batch steps. These
jobs replay the trainer's arithmetic on them against the stored model, one
operator at a time, so every stage of a step can be inspected on its own.
A sample is used only when its user, its positive and every negative have a
usable vector; the catalogue size ``J`` is the number of usable app rows and
the rank divisor ``U`` is the sample's number of drawn negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrec.operators import training as T
from orbitrec.plans import sql_terms as Q
from orbitrec.plans.inputs import APP_SIDE, RANK, draws, model_settings, to_app_columns, valid_apps, valid_users
from orbitrec.session import cut_lineage

SEED = 42


@dataclass
class DrawContext:
    users: DataFrame
    apps: DataFrame
    n_apps: int
    margin: float
    learning_rate: float
    max_sq_norm: float
    dropout: float


def _context(spark: SparkSession, tables: str) -> DrawContext:
    s = model_settings(spark, tables)
    apps = valid_apps(spark, tables, s.rank)
    return DrawContext(
        users=valid_users(spark, tables, s.rank),
        apps=apps,
        n_apps=apps.count(),
        margin=s.margin,
        learning_rate=s.learning_rate,
        max_sq_norm=s.max_sq_norm,
        dropout=s.dropout,
    )


def _used_candidates(spark: SparkSession, tables: str, ctx: DrawContext, step: int | None = 0) -> DataFrame:
    cands = T.draw_candidates(draws(spark, tables, step).drop("step"))
    return T.usable_candidates(cands, ctx.users, ctx.apps)


def _weighted(spark: SparkSession, tables: str, ctx: DrawContext, step: int = 0) -> DataFrame:
    scored = T.score_triplets(_used_candidates(spark, tables, ctx, step), ctx.users, ctx.apps, RANK, ctx.margin)
    return T.rank_weights(T.hardest_negatives(scored), ctx.n_apps)


def score_triplets(spark: SparkSession, tables: str) -> DataFrame:
    """Hinge argument of every stored step-0 slot under the stored vectors."""
    ctx = _context(spark, tables)
    scored = T.score_triplets(_used_candidates(spark, tables, ctx), ctx.users, ctx.apps, RANK, ctx.margin)
    return to_app_columns(
        scored.select("sample_id", "slot", "user_id", "item_id", "neg_id", "sq_pos", "sq_neg", "violation")
    )


def score_triplets_dropout(spark: SparkSession, tables: str, seed: int = SEED) -> DataFrame:
    """Hinge argument of stored step-0 slots with dropout on the difference vectors."""
    ctx = _context(spark, tables)
    scored = T.score_triplets(
        _used_candidates(spark, tables, ctx), ctx.users, ctx.apps, RANK, ctx.margin, ctx.dropout, seed
    )
    return scored.select("sample_id", "slot", "f_pos", "f_neg", "violation")


def hardest_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored step-0 sample: impostor count and the hardest impostor."""
    ctx = _context(spark, tables)
    scored = T.score_triplets(_used_candidates(spark, tables, ctx), ctx.users, ctx.apps, RANK, ctx.margin)
    return to_app_columns(
        T.hardest_negatives(scored).select(
            "sample_id", "user_id", "item_id", "slot", "neg_id", "violation", "n_impostors"
        )
    )


def rank_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated rank and loss weight of every stored step-0 sample with an impostor."""
    ctx = _context(spark, tables)
    return to_app_columns(
        _weighted(spark, tables, ctx).select(
            "sample_id", "user_id", "item_id", "neg_id", "n_impostors", "est_rank", "weight"
        )
    )


def user_gradients(spark: SparkSession, tables: str) -> DataFrame:
    """Summed weighted hinge gradient of each user over stored step 0."""
    ctx = _context(spark, tables)
    return T.user_gradients(_weighted(spark, tables, ctx), RANK).select(
        F.col("id").alias("user_id"), "grad", F.col("n").alias("n_samples")
    )


def app_gradients(spark: SparkSession, tables: str) -> DataFrame:
    """Summed weighted hinge gradient of each app over both roles in stored step 0."""
    ctx = _context(spark, tables)
    return T.item_gradients(_weighted(spark, tables, ctx), RANK).select(
        F.col("id").alias("app_id"), "grad", F.col("n").alias("n_terms")
    )


def _sides(users: DataFrame, apps: DataFrame, *cols: str) -> DataFrame:
    return users.select(F.lit("user").alias("side"), *cols).unionByName(
        apps.select(F.lit(APP_SIDE).alias("side"), *cols)
    )


def accumulate_gradients(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable entity's accumulator after stored step 0."""
    ctx = _context(spark, tables)
    weighted = _weighted(spark, tables, ctx)
    users = T.accumulate_gradients(ctx.users, T.user_gradients(weighted, RANK), RANK)
    apps = T.accumulate_gradients(ctx.apps, T.item_gradients(weighted, RANK), RANK)
    return _sides(users, apps, "id", "grad_sq_sum")


def apply_adagrad(spark: SparkSession, tables: str) -> DataFrame:
    """AdaGrad update and projection of every entity with a gradient in stored step 0."""
    ctx = _context(spark, tables)
    weighted = _weighted(spark, tables, ctx)
    users = T.apply_adagrad(ctx.users, T.user_gradients(weighted, RANK), RANK, ctx.learning_rate, ctx.max_sq_norm)
    apps = T.apply_adagrad(ctx.apps, T.item_gradients(weighted, RANK), RANK, ctx.learning_rate, ctx.max_sq_norm)
    return _sides(users, apps, "id", "features", "grad_sq_sum")


def _step(users: DataFrame, apps: DataFrame, weighted: DataFrame, ctx: DrawContext) -> tuple[DataFrame, DataFrame]:
    new_users = T.step_state(users, T.user_gradients(weighted, RANK), RANK, ctx.learning_rate, ctx.max_sq_norm, True)
    new_apps = T.step_state(apps, T.item_gradients(weighted, RANK), RANK, ctx.learning_rate, ctx.max_sq_norm, False)
    return new_users, new_apps


def train_step_from_draws(spark: SparkSession, tables: str) -> DataFrame:
    """The full model state after one synchronous step over stored step 0."""
    ctx = _context(spark, tables)
    users, apps = _step(ctx.users, ctx.apps, _weighted(spark, tables, ctx), ctx)
    return _sides(users, apps, "id", "features", "grad_sq_sum")


def replay_training_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Replay every stored step in order from the stored model; the final state.

    Which samples are usable is decided once, on the starting tables. Each
    step's state is written to the shared folder before the next step reads
    it, so the plan does not grow with the number of steps.
    """
    ctx = _context(spark, tables)
    candidates = _used_candidates(spark, tables, ctx, None)
    all_draws = draws(spark, tables).select("sample_id", "step")
    candidates = cut_lineage(candidates.join(all_draws, "sample_id", "inner"), "replay-candidates")
    steps = [r["step"] for r in all_draws.select("step").distinct().orderBy("step").collect()]
    users = ctx.users.select("id", "features", "grad_sq_sum")
    apps = ctx.apps.select("id", "features", "grad_sq_sum")
    for step in steps:
        cands = candidates.where(F.col("step") == step).drop("step")
        # One step's scored slots are bounded by its draws; holding them keeps
        # the vector expressions out of the hardest-negative aggregate.
        scored = T.score_triplets(cands, users, apps, RANK, ctx.margin).persist()
        weighted = T.rank_weights(T.hardest_negatives(scored), ctx.n_apps).persist()
        new_users, new_apps = _step(users, apps, weighted, ctx)
        state = cut_lineage(_sides(new_users, new_apps, "id", "features", "grad_sq_sum"), "replay-state")
        weighted.unpersist()
        scored.unpersist()
        users = state.where(F.col("side") == "user").drop("side")
        apps = state.where(F.col("side") == APP_SIDE).drop("side")
    return _sides(users, apps, "id", "features", "grad_sq_sum")


def step_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored step: samples, usable samples, self negatives, impostors, ranks, weights."""
    ctx = _context(spark, tables)
    all_draws = draws(spark, tables)
    counts = all_draws.groupBy("step").agg(F.count("*").alias("n_samples"))
    used = _used_candidates(spark, tables, ctx, None).join(all_draws.select("sample_id", "step"), "sample_id")
    per_step_used = used.groupBy("step").agg(
        F.countDistinct("sample_id").alias("n_used"),
        F.count_if(F.col("neg_id") == F.col("item_id")).cast("bigint").alias("n_self_negatives"),
    )
    scored = T.score_triplets(used.drop("step"), ctx.users, ctx.apps, RANK, ctx.margin)
    weighted = T.rank_weights(T.hardest_negatives(scored), ctx.n_apps).join(
        all_draws.select("sample_id", "step"), "sample_id"
    )
    per_step_w = weighted.groupBy("step").agg(
        F.count("*").alias("n_with_impostor"),
        F.avg("est_rank").alias("mean_est_rank"),
        F.avg("weight").alias("mean_weight"),
    )
    return (
        counts.join(per_step_used, "step", "left")
        .join(per_step_w, "step", "left")
        .select(
            F.col("step").cast("int"),
            "n_samples",
            F.coalesce("n_used", F.lit(0)).cast("bigint").alias("n_used"),
            F.coalesce("n_self_negatives", F.lit(0)).cast("bigint").alias("n_self_negatives"),
            F.coalesce("n_with_impostor", F.lit(0)).cast("bigint").alias("n_with_impostor"),
            "mean_est_rank",
            "mean_weight",
        )
    )


# Expected-result SQL over the input tables: what each job above returns,
# stated independently of the engine (the tests run it with DuckDB).
def _sql_arr(terms: list[str]) -> str:
    return "[" + ", ".join(terms) + "]"


def _sql_slots(step_filter: str) -> str:
    return (
        f"(SELECT step, sample_id, user_id, app_id, unnest(range(len(neg_app_ids))) AS slot, "
        f"unnest(neg_app_ids) AS neg_app_id, len(neg_app_ids) AS n_slots FROM triplet_draws {step_filter})"
    )


def _sql_used(step_filter: str) -> str:
    s = _sql_slots(step_filter)
    return (
        f"(SELECT * FROM {s} WHERE user_id IN (SELECT user_id FROM {Q.valid_users(RANK)}) "
        f"AND app_id IN (SELECT app_id FROM {Q.valid_apps(RANK)}) "
        f"AND sample_id NOT IN (SELECT sample_id FROM {s} WHERE neg_app_id NOT IN (SELECT app_id FROM {Q.valid_apps(RANK)})))"
    )


def _sql_scored(step_filter: str) -> str:
    return f"""(SELECT c.step, c.sample_id, CAST(c.slot AS INTEGER) AS slot, c.user_id, c.app_id, c.neg_app_id, c.n_slots,
        w.features AS w, hp.features AS hp, hn.features AS hn,
        {Q.sq_dist('w.features', 'hp.features', RANK)} AS sq_pos, {Q.sq_dist('w.features', 'hn.features', RANK)} AS sq_neg,
        (SELECT margin FROM model_settings) + {Q.sq_dist('w.features', 'hp.features', RANK)}
          - {Q.sq_dist('w.features', 'hn.features', RANK)} AS violation
      FROM {_sql_used(step_filter)} c JOIN {Q.valid_users(RANK)} w ON w.user_id = c.user_id
      JOIN {Q.valid_apps(RANK)} hp ON hp.app_id = c.app_id JOIN {Q.valid_apps(RANK)} hn ON hn.app_id = c.neg_app_id)"""


def _sql_hardest(step_filter: str) -> str:
    return f"""(SELECT * FROM (
      SELECT *, count(*) OVER (PARTITION BY sample_id) AS n_impostors,
             row_number() OVER (PARTITION BY sample_id ORDER BY violation DESC, slot) AS _pick
      FROM {_sql_scored(step_filter)} WHERE neg_app_id != app_id AND violation >= 0) WHERE _pick = 1)"""


def _sql_weighted(step_filter: str) -> str:
    return f"""(SELECT *, est_rank_ AS est_rank, log2(est_rank_ + 2) AS weight FROM (
      SELECT *, (SELECT count(*) FROM {Q.valid_apps(RANK)}) * n_impostors // n_slots + 1 AS est_rank_
      FROM {_sql_hardest(step_filter)}))"""


_STEP0 = "WHERE step = 0"
_W = _sql_weighted(_STEP0)
_USER_TERMS = (
    f"(SELECT user_id AS id, {_sql_arr([f'(2.0 * weight * (({Q.item('w', k)} - {Q.item('hp', k)}) - ({Q.item('w', k)} - {Q.item('hn', k)})))' for k in range(RANK)])}"
    f" AS g FROM {_W})"
)
_APP_TERMS = (
    f"(SELECT app_id AS id, {_sql_arr([f'(-(2.0 * weight) * ({Q.item('w', k)} - {Q.item('hp', k)}))' for k in range(RANK)])} AS g FROM {_W} "
    f"UNION ALL SELECT neg_app_id AS id, {_sql_arr([f'(2.0 * weight * ({Q.item('w', k)} - {Q.item('hn', k)}))' for k in range(RANK)])} AS g FROM {_W})"
)


def _sql_summed(terms: str) -> str:
    return f"(SELECT id, {_sql_arr([f'sum({Q.item('g', k)})' for k in range(RANK)])} AS grad, count(*) AS n FROM {terms} GROUP BY id)"


_UG = _sql_summed(_USER_TERMS)
_AG = _sql_summed(_APP_TERMS)
_SU = f"(SELECT user_id AS id, features, grad_sq_sum FROM {Q.valid_users(RANK)})"
_SA = f"(SELECT app_id AS id, features, grad_sq_sum FROM {Q.valid_apps(RANK)})"


def _sql_updated(state: str, grads: str) -> str:
    g2 = Q.sq_norm("g.grad", RANK)
    moved = _sql_arr([f"({Q.item('s.features', k)} - (SELECT learning_rate FROM model_settings) * {Q.item('g.grad', k)} / sqrt(s.grad_sq_sum + {g2}))" for k in range(RANK)])
    return f"""(SELECT id, CASE WHEN sq <= (SELECT max_sq_norm FROM model_settings) THEN v
                 ELSE {_sql_arr([f"({Q.item('v', k)} * (sqrt((SELECT max_sq_norm FROM model_settings)) / sqrt(sq)))" for k in range(RANK)])} END AS features,
                 grad_sq_sum FROM (
      SELECT id, v, grad_sq_sum, {Q.sq_norm('v', RANK)} AS sq FROM (
        SELECT s.id, s.grad_sq_sum + {g2} AS grad_sq_sum,
               CASE WHEN s.grad_sq_sum + {g2} = 0 THEN s.features ELSE {moved} END AS v
        FROM {state} s JOIN {grads} g ON g.id = s.id)))"""


def _sql_clipped(state: str) -> str:
    return f"""(SELECT id, CASE WHEN sq <= (SELECT max_sq_norm FROM model_settings) THEN features
                 ELSE {_sql_arr([f"({Q.item('features', k)} * (sqrt((SELECT max_sq_norm FROM model_settings)) / sqrt(sq)))" for k in range(RANK)])} END AS features,
                 grad_sq_sum FROM (SELECT id, features, grad_sq_sum, {Q.sq_norm('features', RANK)} AS sq FROM {state}))"""


SCORE_TRIPLETS_SQL = (
    f"SELECT sample_id, slot, user_id, app_id, neg_app_id, sq_pos, sq_neg, violation FROM {_sql_scored(_STEP0)}"
)

HARDEST_NEGATIVES_SQL = (
    f"SELECT sample_id, user_id, app_id, slot, neg_app_id, violation, n_impostors FROM {_sql_hardest(_STEP0)}"
)

RANK_WEIGHTS_SQL = f"SELECT sample_id, user_id, app_id, neg_app_id, n_impostors, est_rank, weight FROM {_W}"

USER_GRADIENTS_SQL = f"SELECT id AS user_id, grad, n AS n_samples FROM {_UG}"

APP_GRADIENTS_SQL = f"SELECT id AS app_id, grad, n AS n_terms FROM {_AG}"

ACCUMULATE_GRADIENTS_SQL = f"""
SELECT 'user' AS side, s.id, s.grad_sq_sum + coalesce({Q.sq_norm('g.grad', RANK)}, 0) AS grad_sq_sum
FROM {_SU} s LEFT JOIN {_UG} g ON g.id = s.id
UNION ALL
SELECT 'app' AS side, s.id, s.grad_sq_sum + coalesce({Q.sq_norm('g.grad', RANK)}, 0) FROM {_SA} s LEFT JOIN {_AG} g ON g.id = s.id
"""

APPLY_ADAGRAD_SQL = f"""
SELECT 'user' AS side, id, features, grad_sq_sum FROM {_sql_updated(_SU, _UG)}
UNION ALL SELECT 'app' AS side, id, features, grad_sq_sum FROM {_sql_updated(_SA, _AG)}
"""

TRAIN_STEP_FROM_DRAWS_SQL = f"""
SELECT 'user' AS side, id, features, grad_sq_sum FROM {_sql_updated(_SU, _UG)}
UNION ALL SELECT 'user', id, features, grad_sq_sum FROM {_sql_clipped(f"(SELECT * FROM {_SU} WHERE id NOT IN (SELECT id FROM {_UG}))")}
UNION ALL SELECT 'app', id, features, grad_sq_sum FROM {_sql_updated(_SA, _AG)}
UNION ALL SELECT 'app', id, features, grad_sq_sum FROM {_SA} WHERE id NOT IN (SELECT id FROM {_AG})
"""

STEP_DIAGNOSTICS_SQL = f"""
WITH u AS {_sql_used('')}, w AS {_sql_weighted('')}
SELECT d.step, d.n_samples, coalesce(x.n_used, 0) AS n_used, coalesce(x.n_self, 0) AS n_self_negatives,
       coalesce(y.n_w, 0) AS n_with_impostor, y.mean_est_rank, y.mean_weight
FROM (SELECT step, count(*) AS n_samples FROM triplet_draws GROUP BY step) d
LEFT JOIN (SELECT step, count(DISTINCT sample_id) AS n_used, count(*) FILTER (WHERE neg_app_id = app_id) AS n_self
           FROM u GROUP BY step) x ON x.step = d.step
LEFT JOIN (SELECT step, count(*) AS n_w, avg(est_rank) AS mean_est_rank, avg(weight) AS mean_weight
           FROM w GROUP BY step) y ON y.step = d.step
"""

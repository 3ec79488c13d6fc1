"""Loading the app-usage tables into the engine's canonical shapes.

The stored tables name their keys ``user_id`` / ``app_id``; the operators work
on ``(user_id, item_id)`` interactions and ``(id, features, grad_sq_sum)``
factor tables. Only the columns a job needs are selected, so Parquet scans
read just those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrec.operators.factors import valid_factors
from orbitrec.sources.tables import read_table, usage_interactions

RANK = 10
APP_SIDE = "app"


@dataclass(frozen=True)
class ModelSettings:
    """The stored model's one settings row."""

    model_name: str
    rank: int
    learning_rate: float
    margin: float
    max_sq_norm: float
    dropout: float
    num_negatives: int
    batch_size: int
    steps_per_epoch: int
    epochs_done: int
    steps_done: int


def model_settings(spark: SparkSession, folder: str) -> ModelSettings:
    row = read_table(spark, folder, "model_settings").limit(1).collect()[0]
    return ModelSettings(
        model_name=row["model_name"],
        rank=int(row["rank"]),
        learning_rate=float(row["learning_rate"]),
        margin=float(row["margin"]),
        max_sq_norm=float(row["max_sq_norm"]),
        dropout=float(row["dropout"]),
        num_negatives=int(row["num_negatives"]),
        batch_size=int(row["batch_size"]),
        steps_per_epoch=int(row["steps_per_epoch"]),
        epochs_done=int(row["epochs_done"]),
        steps_done=int(row["steps_done"]),
    )


def usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows with both ids present, as ``(user_id, item_id)``."""
    return usage_interactions(read_table(spark, folder, "app_usage").select("user_id", "app_id"))


def user_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored user row as ``(id, features, grad_sq_sum)``."""
    return read_table(spark, folder, "user_factors").select(
        F.col("user_id").alias("id"), "features", "grad_sq_sum"
    )


def app_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored app row as ``(id, features, grad_sq_sum)``."""
    return read_table(spark, folder, "app_factors").select(
        F.col("app_id").alias("id"), "features", "grad_sq_sum"
    )


def valid_users(spark: SparkSession, folder: str, rank: int = RANK) -> DataFrame:
    return valid_factors(user_factors(spark, folder), rank)


def valid_apps(spark: SparkSession, folder: str, rank: int = RANK) -> DataFrame:
    return valid_factors(app_factors(spark, folder), rank)


def draws(spark: SparkSession, folder: str, step: int | None = None) -> DataFrame:
    """Stored triplet draws as ``(step, sample_id, user_id, item_id, neg_item_ids)``."""
    d = read_table(spark, folder, "triplet_draws").select(
        "step", "sample_id", "user_id", F.col("app_id").alias("item_id"), F.col("neg_app_ids").alias("neg_item_ids")
    )
    if step is not None:
        d = d.where(F.col("step") == step)
    return d


def to_app_columns(df: DataFrame) -> DataFrame:
    """Rename canonical item columns back to the app vocabulary."""
    renames = {"item_id": "app_id", "neg_id": "neg_app_id", "item_idx": "app_idx"}
    for a, b in renames.items():
        if a in df.columns:
            df = df.withColumnRenamed(a, b)
    return df

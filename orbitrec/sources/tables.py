"""Readers for the input tables and the interaction views derived from them.

Interactions are ``(user_id bigint, item_id bigint)`` rows, repeats kept: there
is no rating, weight or time. Each reader selects only the columns it needs,
so the Parquet scan reads two columns and pushes the null filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("item_id", T.LongType(), False),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` as ``name.parquet``.

    With a ``schema`` no file is opened to find out the columns.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def usage_interactions(app_usage: DataFrame) -> DataFrame:
    """Usage rows with both ids present, as ``(user_id, item_id)``.

    The id -1 is an ordinary id. Rows whose app could not be resolved carry a
    null ``app_id`` and are left out.
    """
    return app_usage.where(F.col("user_id").isNotNull() & F.col("app_id").isNotNull()).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("app_id").cast("bigint").alias("item_id"),
    )


def events_interactions(events: DataFrame) -> DataFrame:
    """Events as interactions: the user, and the integer ``k`` of the JSON props.

    Rows whose props is null, not a JSON object or has no 64-bit integer
    ``k``, and rows without a user, are left out. Repeats are kept.
    """
    # Within brackets, anything after the object makes the whole text invalid.
    parsed = F.from_json(
        F.concat(F.lit("["), F.col("props"), F.lit("]")), "array<struct<k: bigint>>", {"allowSingleQuotes": "false"}
    )
    return (
        events.select("user_id", F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0))["k"]).alias("item_id"))
        .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .select(F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"))
    )


def purchase_interactions(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines as purchases: the ordering customer as user, the part as item.

    Order keys are unique, so this is a many-to-one join and every matched
    line gives exactly one row; repeated lines are all kept.
    """
    lines = lineitem.select("l_orderkey", "l_partkey").where(F.col("l_partkey").isNotNull())
    heads = orders.select("o_orderkey", "o_custkey").where(F.col("o_custkey").isNotNull())
    return lines.join(heads, lines.l_orderkey == heads.o_orderkey, "inner").select(
        F.col("o_custkey").cast("bigint").alias("user_id"),
        F.col("l_partkey").cast("bigint").alias("item_id"),
    )


def embedding_factors(embeddings: DataFrame, id_offset: int = 0) -> DataFrame:
    """Fixed embeddings as a factor table ``(id, features)``.

    ``id = vec_id - id_offset``, so one embedding table can serve both sides
    (for instance items at ``vec_id = i`` and users at ``vec_id = u + 100``).
    Single-precision values are widened to double exactly.
    """
    return embeddings.select(
        (F.col("vec_id") - F.lit(id_offset)).cast("bigint").alias("id"),
        F.col("embedding").cast("array<double>").alias("features"),
    )

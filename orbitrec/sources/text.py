"""Raw pipe-delimited usage lines: parse by position, validate, quarantine.

A line is split on the literal character ``|`` into fields numbered from 0;
nothing is trimmed. Field 0 (a time stamp) and every field after 2 are
ignored. A line is valid when it has at least three fields and fields 1 and 2
are integers: an optional ``+`` or ``-`` followed by ASCII digits only, with a
value inside the signed 64-bit range. Anything else (an empty line, a missing
field, white space, a trailing carriage return, decimals, hex, non-ASCII
digits) is malformed and goes to a quarantine table with a reason.

Reasons, in the order they are tested: ``empty``, ``too_few_fields``,
``bad_user``, ``bad_app``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# \A and \z anchor at the very start and end, so a trailing line terminator
# such as "\r" cannot slip past the pattern (Java's "$" would allow it).
INTEGER_FIELD = r"\A[+-]?[0-9]+\z"

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]
PARSED_COLUMNS = ["file_name", "line_no", "user_id", "app_id"]


def _integer_field(field: Column) -> Column:
    """The field as bigint when it is a well-formed 64-bit integer, else null."""
    return F.when(field.rlike(INTEGER_FIELD), field.try_cast("bigint"))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user_id``, ``app_id`` and ``reason`` (null for a valid line)."""
    fields = F.split(F.col(line_col), r"\|", -1)
    enough = F.size(fields) >= 3
    user = F.when(enough, _integer_field(fields.getItem(1)))
    app = F.when(enough, _integer_field(fields.getItem(2)))
    reason = (
        F.when(F.col(line_col) == "", F.lit("empty"))
        .when(~enough, F.lit("too_few_fields"))
        .when(user.isNull(), F.lit("bad_user"))
        .when(app.isNull(), F.lit("bad_app"))
    )
    return lines.select("*", user.alias("user_id"), app.alias("app_id"), reason.alias("reason"))


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Parsed rows of the valid lines: ``(file_name, line_no, user_id, app_id)``."""
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``(file_name, line_no, line, reason)``."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def validation_report(parsed: DataFrame) -> DataFrame:
    """Malformed lines counted per file and reason, with the first line number."""
    return (
        malformed_lines(parsed)
        .groupBy("file_name", "reason")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def read_text_interactions(
    spark: SparkSession, path: str, sep: str = "|", user_field: int = 1, item_field: int = 2
) -> DataFrame:
    """Read headerless delimited text files as ``(user_id, item_id)``.

    Fields are split on the literal separator ``sep`` and taken by position.
    Strict: a line that is empty, too short or carries a non-integer id fails
    the job, rather than being dropped silently.
    """
    raw = spark.read.schema("value string").text(path)
    min_fields = max(user_field, item_field) + 1
    fields = F.split(F.col("value"), re.escape(sep), -1)
    user_text = fields.getItem(user_field)
    item_text = fields.getItem(item_field)
    ok = (
        (F.size(fields) >= min_fields)
        & F.coalesce(user_text.rlike(INTEGER_FIELD), F.lit(False))
        & F.coalesce(item_text.rlike(INTEGER_FIELD), F.lit(False))
    )
    checked = raw.select(
        F.when(ok, user_text.try_cast("bigint")).alias("user_id"),
        F.when(ok, item_text.try_cast("bigint")).alias("item_id"),
        F.col("value"),
    )
    bad = F.col("user_id").isNull() | F.col("item_id").isNull()
    return checked.select(
        F.when(bad, F.raise_error(F.concat(F.lit("malformed interaction line: "), F.col("value"))))
        .otherwise(F.col("user_id"))
        .cast("bigint")
        .alias("user_id"),
        F.col("item_id"),
    )

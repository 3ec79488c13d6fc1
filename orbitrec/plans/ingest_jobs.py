"""Batch ingestion of raw usage export lines.

Lines are parsed by position (``stamp|user|app|...``), validated, and split
into parsed interactions and a quarantine of malformed lines with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitrec.session import new_run_folder
from orbitrec.sources import storage, text
from orbitrec.sources.tables import read_table


def usage_text_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed lines counted per export file and reason."""
    return text.validation_report(text.parse_lines(read_table(spark, tables, "usage_lines", text.LINES_SCHEMA)))


def ingest_lines(spark: SparkSession, lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Parse ``(file_name, line_no, line)`` rows and write the results under ``output``.

    ``parsed/`` holds ``(file_name, line_no, user_id, app_id)`` of the valid
    lines, ``quarantine/`` every malformed line with its reason and
    ``interactions/`` the ``(user_id, app_id)`` table; all are replaced.
    ``strict`` fails the job when any line is malformed. Returns the parsed
    rows read back.
    """
    parsed = text.parse_lines(lines.select("file_name", "line_no", "line"))
    parsed.write.mode("overwrite").parquet(f"{output}/all")
    parsed = spark.read.schema(parsed.schema).parquet(f"{output}/all")
    if strict:
        bad = text.malformed_lines(parsed).limit(1).collect()
        if bad:
            raise ValueError(f"malformed usage line {bad[0]['file_name']}:{bad[0]['line_no']} ({bad[0]['reason']})")
    text.malformed_lines(parsed).write.mode("overwrite").parquet(f"{output}/quarantine")
    valid = text.valid_lines(parsed)
    valid.write.mode("overwrite").parquet(f"{output}/parsed")
    valid = spark.read.schema(valid.schema).parquet(f"{output}/parsed")
    storage.save_interactions(valid.withColumnRenamed("app_id", "item_id"), f"{output}/interactions")
    return valid.select(*text.PARSED_COLUMNS)


def usage_text_ingest(spark: SparkSession, tables: str, output: str | None = None, strict: bool = False) -> DataFrame:
    """Parse the raw usage lines, quarantine malformed ones, write the interactions."""
    out = output or new_run_folder(spark, "ingest")
    return ingest_lines(spark, read_table(spark, tables, "usage_lines", text.LINES_SCHEMA), out, strict)


# Expected-result SQL over the input tables: what each job above returns,
# stated independently of the engine (the tests run it with DuckDB).
def _well_formed(field: str) -> str:
    return f"(coalesce(regexp_full_match({field}, '[+-]?[0-9]+'), false) AND TRY_CAST({field} AS BIGINT) IS NOT NULL)"


_CHECKED = f"""(SELECT file_name, line_no, line, f,
      CASE WHEN line = '' THEN 'empty' WHEN len(f) < 3 THEN 'too_few_fields'
           WHEN NOT {_well_formed('f[2]')} THEN 'bad_user' WHEN NOT {_well_formed('f[3]')} THEN 'bad_app' END AS reason
    FROM (SELECT file_name, line_no, line, string_split(line, '|') AS f FROM usage_lines))"""

USAGE_TEXT_VALIDATION_SQL = f"""
SELECT file_name, reason, count(*) AS n_lines, min(line_no) AS first_line_no FROM {_CHECKED}
WHERE reason IS NOT NULL GROUP BY file_name, reason
"""

USAGE_TEXT_INGEST_SQL = f"""
SELECT file_name, line_no, CAST(f[2] AS BIGINT) AS user_id, CAST(f[3] AS BIGINT) AS app_id FROM {_CHECKED}
WHERE reason IS NULL
"""

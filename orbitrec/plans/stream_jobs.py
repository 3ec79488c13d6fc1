"""Streaming jobs over the usage export lines, run to completion.

The source is the folder (or file pattern) where export line tables land.
Each job runs its streaming query with an available-now trigger, so it
processes everything that has arrived and stops; started again with the same
checkpoint it continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitrec.session import new_run_folder
from orbitrec.streaming import ingest


def usage_lines_source(tables: str) -> str:
    """Pattern of the export line tables in ``tables``: ``usage_lines*.parquet``."""
    return f"{tables.rstrip('/')}/usage_lines*.parquet"


def usage_text_ingest_stream(
    spark: SparkSession, tables: str, source: str | None = None, folder: str | None = None
) -> DataFrame:
    """Stream usage lines through parse and quarantine; return everything ingested."""
    out = folder or new_run_folder(spark, "ingest-stream")
    query = ingest.start_line_ingest(spark, source or usage_lines_source(tables), f"{out}/output", f"{out}/checkpoint")
    query.awaitTermination()
    return ingest.read_ingested(spark, f"{out}/output")


def support_counts_stream(
    spark: SparkSession, tables: str, source: str | None = None, folder: str | None = None, min_count: int = 10
) -> DataFrame:
    """Running per-user and per-app counts of valid streamed lines, with the support flag."""
    out = folder or new_run_folder(spark, "support-stream")
    query = ingest.start_support_counts(
        spark, source or usage_lines_source(tables), f"{out}/output", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return ingest.read_support_counts(spark, f"{out}/output", min_count)

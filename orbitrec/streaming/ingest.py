"""Continuous ingestion of usage export lines with Structured Streaming.

Both jobs read ``(file_name, line_no, line)`` rows as they arrive in a Parquet
source folder, parse and validate them exactly as the batch ingestion does,
and keep their progress in a checkpoint location so that a stopped and
restarted query neither loses nor repeats a line.

* ``start_line_ingest`` appends parsed rows and quarantined lines. Each
  micro-batch writes into its own ``batch_id=N`` folder with ``overwrite``,
  so a batch replayed after a failure replaces its own output instead of
  adding a second copy.
* ``start_support_counts`` keeps running per-user and per-app row counts in
  the state store (a streaming aggregation, combined map-side) and stores each
  micro-batch's changed counts. Every few batches these are merged into one
  table of totals, so that what is stored follows the number of keys, not the
  number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbitrec.sources import text

_COUNTS_SCHEMA = "side string, id bigint, n_rows bigint"
# Part of the stored layout: a restarted query must go on with the same number.
_BATCHES_PER_MERGE = 8


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``(file_name, line_no, line)`` rows from Parquet files under ``source``."""
    reader = spark.readStream.schema(text.LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_line_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingestion query: ``output/parsed`` and ``output/quarantine``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = text.parse_lines(batch).persist()
        _write_batch(text.valid_lines(parsed), f"{output}/parsed", batch_id)
        _write_batch(text.malformed_lines(parsed), f"{output}/quarantine", batch_id)
        parsed.unpersist()

    writer = read_line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(per_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Everything ingested so far: ``(file_name, line_no, user_id, app_id)``."""
    schema = "file_name string, line_no bigint, user_id bigint, app_id bigint, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{output}/parsed").select(*text.PARSED_COLUMNS)


def read_quarantined(spark: SparkSession, output: str) -> DataFrame:
    schema = "file_name string, line_no bigint, line string, reason string, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{output}/quarantine").select(*text.QUARANTINE_COLUMNS)


def support_counts(lines: DataFrame) -> DataFrame:
    """Running ``(side, id, n_rows)`` over valid lines; works on streams and tables."""
    valid = text.valid_lines(text.parse_lines(lines))
    keys = valid.select(
        F.explode(
            F.array(
                F.struct(F.lit("user").alias("side"), F.col("user_id").alias("id")),
                F.struct(F.lit("app").alias("side"), F.col("app_id").alias("id")),
            )
        ).alias("_k")
    ).select("_k.side", "_k.id")
    return keys.groupBy("side", "id").agg(F.count("*").alias("n_rows"))


def _latest_counts(stored: DataFrame) -> DataFrame:
    """The running total of each key: counts only grow, so it is the largest one stored."""
    return stored.groupBy("side", "id").agg(F.max("n_rows").alias("n_rows"))


def _store_counts(changed: DataFrame, batch_id: int, folder: str) -> None:
    """Store a micro-batch's changed counts, and merge them with the totals when it is time.

    A batch takes the place of one that the last merge already covers, and totals
    are written to two folders in turn. So whatever is being replaced is also
    stored elsewhere, and a batch repeated after a failure gives the same result.
    """
    merge, place = divmod(batch_id, _BATCHES_PER_MERGE)
    changed.write.mode("overwrite").parquet(f"{folder}/changes_{place}")
    if place == _BATCHES_PER_MERGE - 1:
        parts = [f"{folder}/changes_{i}" for i in range(_BATCHES_PER_MERGE)]
        if merge:
            parts.append(f"{folder}/totals_{(merge - 1) % 2}")
        stored = changed.sparkSession.read.schema(_COUNTS_SCHEMA).parquet(*parts)
        _latest_counts(stored).write.mode("overwrite").parquet(f"{folder}/totals_{merge % 2}")


def start_support_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running-count query, which keeps its counts under ``output/counts``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _store_counts(batch, batch_id, f"{output}/counts")

    counts = support_counts(read_line_stream(spark, source, max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(per_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_support_counts(spark: SparkSession, output: str, min_count: int = 10) -> DataFrame:
    """Latest running count per ``(side, id)`` and whether it meets ``min_count``."""
    stored = spark.read.schema(_COUNTS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{output}/counts")
    return _latest_counts(stored).select("side", "id", "n_rows", (F.col("n_rows") >= min_count).alias("qualifies"))

"""Streaming ingestion equals batch ingestion and survives a restart."""

from __future__ import annotations

import tempfile

import pytest

from orbitrec.plans import ingest_jobs
from orbitrec.sources.tables import read_table
from orbitrec.streaming import ingest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restart_counts_each_line_once(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    lines = read_table(spark, tables, "usage_lines")
    source = tempfile.mkdtemp(prefix="arrivals-")
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    first = lines.where("line_no % 2 = 0")
    second = lines.where("line_no % 2 = 1")
    first.write.mode("append").parquet(source)
    ingest.start_line_ingest(spark, source, out, ckpt).awaitTermination()
    # A second batch of files arrives after the query stopped; restarting
    # from the same checkpoint reads only the new files.
    second.write.mode("append").parquet(source)
    ingest.start_line_ingest(spark, source, out, ckpt).awaitTermination()
    ingest.start_line_ingest(spark, source, out, ckpt).awaitTermination()
    batch = ingest_jobs.usage_text_ingest(spark, tables)
    assert _rows(ingest.read_ingested(spark, out)) == _rows(batch)

    counts_out, counts_ckpt = tempfile.mkdtemp(prefix="cnt-"), tempfile.mkdtemp(prefix="cntck-")
    ingest.start_support_counts(spark, source, counts_out, counts_ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = ingest.read_support_counts(spark, counts_out)
    expected = ingest.support_counts(lines)
    got = {(r["side"], r["id"]): (r["n_rows"], r["qualifies"]) for r in streamed.collect()}
    exp = {(r["side"], r["id"]): (r["n_rows"], r["n_rows"] >= 10) for r in expected.collect()}
    assert got == exp


# Made-up export lines, each malformed in its own way but the first and the last.
LINES = [
    ("t|7|-1|x", None),
    ("", "empty"),
    ("t|7", "too_few_fields"),
    ("t| 7|3", "bad_user"),
    ("t|7|3\r", "bad_app"),
    ("t|7|9223372036854775808", "bad_app"),
    ("t|+8|03", None),
]


def _lines(spark):
    rows = [("export", i, line) for i, (line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_malformed_lines_go_to_both_quarantines(spark, tmp_path):
    expected = [("export", i, line, reason) for i, (line, reason) in enumerate(LINES) if reason]
    parsed = [("export", 0, 7, -1), ("export", 6, 8, 3)]
    assert _rows(ingest_jobs.ingest_lines(spark, _lines(spark), f"{tmp_path}/batch")) == parsed
    assert _rows(spark.read.parquet(f"{tmp_path}/batch/quarantine")) == expected

    _lines(spark).write.parquet(f"{tmp_path}/arrivals")
    out = f"{tmp_path}/stream"
    ingest.start_line_ingest(spark, f"{tmp_path}/arrivals", out, f"{tmp_path}/progress").awaitTermination()
    assert _rows(ingest.read_ingested(spark, out)) == parsed
    assert _rows(ingest.read_quarantined(spark, out)) == expected


def test_strict_ingestion_fails_and_keeps_earlier_output(spark, tmp_path):
    good = _lines(spark).where("line_no in (0, 6)")
    ingest_jobs.ingest_lines(spark, good, f"{tmp_path}/out", strict=True)
    with pytest.raises(ValueError, match="malformed usage line export:"):
        ingest_jobs.ingest_lines(spark, _lines(spark), f"{tmp_path}/out", strict=True)
    assert spark.read.parquet(f"{tmp_path}/out/interactions").count() == 2


def test_stored_counts_follow_the_keys_not_the_batches(spark, tmp_path):
    source, out, progress = f"{tmp_path}/arrivals", f"{tmp_path}/out", f"{tmp_path}/progress"
    stored = []
    for arrivals in (11, 15):  # the query stops in between, before and after a merge
        rows = spark.range(arrivals * 4).selectExpr("'f' as file_name", "id as line_no", "concat('t|', id % 4, '|5') as line")
        rows.repartitionByRange(arrivals, "line_no").write.mode("append").parquet(source)
        ingest.start_support_counts(spark, source, out, progress, max_files_per_trigger=1).awaitTermination()
        stored.append(spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/counts").count())
    counts = {(r["side"], r["id"]): r["n_rows"] for r in ingest.read_support_counts(spark, out).collect()}
    assert counts == {("app", 5): 4 * 26} | {("user", u): 26 for u in range(4)}
    # Five keys: at most eight batches of changes and two tables of totals.
    assert max(stored) <= 5 * 10

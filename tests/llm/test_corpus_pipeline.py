"""Stages of the corpus pipeline on documents whose ids repeat or are missing."""

from __future__ import annotations

from corpus_pipeline import drop_near_duplicates, drop_repeated_passages


def _text(name: str) -> str:
    return " ".join(f"{name}{i}" for i in range(40))


def test_stages_keep_one_row_of_each_text_whatever_its_id(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "b"), (None, "c"), (None, "c"), (3, "d")]
    docs = spark.createDataFrame([(i, _text(t), len(_text(t))) for i, t in rows], "doc_id bigint, text string, n_chars int")
    expected = {(1, _text("a")), (2, _text("b")), (None, _text("c")), (3, _text("d"))}
    single = drop_near_duplicates(spark, docs, "")
    found = [(r.doc_id, r.text) for r in single.collect()]
    assert len(found) == 4 and set(found) == expected
    found = [(r.doc_id, r.text) for r in drop_repeated_passages(spark, single, "").collect()]
    assert len(found) == 4 and set(found) == expected


def test_extra_columns_come_back_as_they_were(spark):
    """Also those that are named like the columns the stages work with."""
    names = ["row_key", "row", "n_words", "n_removed", "kept_text", "component_id", "shard"]
    rows = [(i, _text(t), 0, *(f"{n}{i}" for n in names)) for i, t in enumerate("aabc")]
    schema = "doc_id bigint, text string, n_chars int, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    kept = drop_repeated_passages(spark, drop_near_duplicates(spark, docs, ""), "")
    assert kept.columns == docs.columns
    assert {tuple(r)[3:] for r in kept.collect()} == {r[3:] for r in rows if r[0] != 1}

"""Toxicity: the grammar on made-up clauses, and held-out accuracy on labelled documents."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orbitrec.llm.toxicity import (
    ToxicityModel,
    aimed,
    negation,
    reported_speech,
    score_toxicity,
    train_toxicity_model,
)
from orbitrec.llm.words import Words

GRAMMAR = negation().then(reported_speech()).then(aimed())


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What a fool.", 2.0),
        ("You fool!", 3.0),  # with a target
        ("A fool, you know.", 2.0),  # the target is in the next clause
        ("Such a foolish thing you did.", 2.0 + 0.5),  # the target comes after
        ("He is not a fool.", 0.0),
        ("Not one of us here was a fool.", 2.0),  # too far from the negation
        ("They said what a fool.", 2.0 * 1.5 * 0.3),
        ("I will kill time.", 0.2 * 2.0),
        ("I will kill you.", 0.2 * 2.0 + 1.3),
        ("A calm day.", 0.0),
        ("", 0.0),
        (" ".join(["word"] * 40 + ["fool"] * 2), 4.0),  # no mark for many words
    ],
)
def test_clauses_are_scored_by_the_grammar(text, expected):
    model = ToxicityModel({"fool": 2.0}, GRAMMAR)
    _, _, score = model.clauses(Words.of(pa.array([text])))
    assert score.sum() == pytest.approx(expected)


def test_composition_equals_running_one_after_the_other():
    first, second, both = negation(), reported_speech(), negation().then(reported_speech())
    kinds = [1, 4, 0, 1, 5, 2, 3, 1, 6, 1, 4, 5, 0, 0, 0, 2]
    a = b = c = 0
    for kind in kinds:
        written, weight = first.writes[a, kind], first.weight[a, kind]
        expected = second.writes[b, written], weight * second.weight[b, written]
        assert (both.writes[c, kind], both.weight[c, kind]) == expected
        a, b, c = first.to[a, kind], second.to[b, written], both.to[c, kind]


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(docs.where(~held_out), labels.where(~held_out))
    found = score_toxicity(docs.where(held_out), model).join(labels, "doc_id").toPandas()
    caught = found["score"][found["toxic"] == 1] >= 0.5
    clean = found["score"][found["toxic"] == 0] < 0.5
    assert caught.mean() > 0.9 and clean.mean() > 0.99


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "fool " * 5000, "x"), (2, "!!!", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int")
    model = train_toxicity_model(docs, labels)
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0.5] * 4
    assert score_toxicity(docs.limit(0), model).collect() == []

"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written and read again for the next one. All but the last keep the columns of
``docs``. Vocabulary files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrec.llm.language import keep_identified, train_language_model, vocabulary_pieces
from orbitrec.llm.packing import Capacity, pack, token_pieces
from orbitrec.llm.phrases import remove_repeated_passages
from orbitrec.llm.secret_spans import mask_secrets
from orbitrec.llm.simhash import near_duplicates
from orbitrec.llm.token_ids import WordEncoder
from orbitrec.session import cut_lineage


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, having learned from the labelled ones."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return keep_identified(docs, train_language_model(docs, vocabulary_pieces(vocabulary)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: that with the least id, if any has one.

    Rows are told apart by a key of their own, so ids may repeat or be missing.
    """
    # Stored, as a second reading could number the rows otherwise. The row's own
    # columns stay together under one name, so that none of theirs clashes.
    keyed = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")), "keyed")
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "row.text"), shingle_words=4, radius=4)
    members = cut_lineage(
        groups.select(F.col("doc_id").alias("row_key"), "component_id").join(
            keyed.select("row_key", "row.doc_id"), "row_key"
        ),
        "groups",
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = members.groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    dropped = cut_lineage(members.join(first, "row_key", "left_anti").select("row_key"), "near-duplicates")
    return keyed.join(dropped, "row_key", "left_anti").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds; a document left without words goes.

    Documents without such passages keep their text as it is, and so do those
    without an id, which are neither earlier nor later than others.
    """
    # The other columns stay together under one name, so that none of theirs clashes.
    rows = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    kept = remove_repeated_passages(rows, window=13, carry=("row", "text")).where("n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")).alias("text")
    cut = kept.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
    unplaced = docs.where(F.col("doc_id").isNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _measured(cut, docs).unionByName(unplaced)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mask in place of every credential."""
    return _measured(mask_secrets(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4,096 tokens."""
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(token_pieces(docs, encoder, end_id=1, max_tokens=4096), Capacity(tokens=4096))


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and the length of its texts."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", length).select(*docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and covers every row of its table
and every text as a whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrec.llm.alignment import Aligner, ByteTokenizer, PieceTokenizer, align_documents
from orbitrec.llm.chat import maximal_conversations, render_chat
from orbitrec.llm.fingerprints import likeness, spelled, with_fingerprint, with_next
from orbitrec.llm.language import identify_language, train_language_model, vocabulary_pieces
from orbitrec.llm.neighbours import nearest_vectors
from orbitrec.llm.packing import Capacity, pack, token_pieces
from orbitrec.llm.phrases import remove_repeated_passages
from orbitrec.llm.piece_ids import PieceEncoder, encode_pieces
from orbitrec.llm.secret_spans import secret_spans
from orbitrec.llm.simhash import near_duplicates
from orbitrec.llm.token_files import read_token_files, write_token_files
from orbitrec.llm.token_ids import WordEncoder
from orbitrec.llm.toxicity import score_toxicity, train_toxicity_model
from orbitrec.llm.whitening import whiten
from orbitrec.session import new_run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, having learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(docs.where(~held_out), vocabulary_pieces(_vocabulary("piece_bpe_32k.model")))
    found = identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the credentials in every document."""
    found = secret_spans(_table(spark, tables_dir, "documents"))

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [
        f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint) as n_{kind}"
        for kind in ("assign", "access", "hex")
    ]
    base = listed("filter(spans, s -> s.kind in ('assign', 'access', 'hex'))")
    return found.selectExpr(
        "doc_id", *counts, f"sha2({base}, 256) as base_sha256", f"{listed('spans')} as spans"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document, cut only where it exceeds 4,096 tokens, into sequences."""
    pieces = token_pieces(
        _table(spark, tables_dir, "documents"),
        WordEncoder(_vocabulary("word_bpe_49k.json"), special_tokens=True),
        end_id=1,
        max_tokens=4096,
    )
    return pack(pieces, Capacity(tokens=4096))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files and list what they hold."""
    manifest = write_token_files(
        _table(spark, tables_dir, "documents"),
        WordEncoder(_vocabulary("byte_bpe_50k.json"), special_tokens=True),
        end_id=0,
        folder=new_run_folder(spark, "token-files"),
    )
    return read_token_files(manifest)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the passages of 13 words that an earlier one holds."""
    kept = remove_repeated_passages(_table(spark, tables_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash over four-word runs differs in at most 4 bits."""
    groups = near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last third comes from the next one."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(
        with_fingerprint(docs, "text", "own"), {"next_text": "text", "next_own": "own"}
    ).selectExpr(
        "doc_id",
        "own",
        "next_own",
        "length(text) as n_chars",
        """concat(substring(text, 1, int(length(text) - length(text) div 3)),
                  substring(next_text, 1, int(length(text) div 3))) as edited_text""",
    )
    return with_fingerprint(rows, "edited_text", "edited").select(
        "doc_id",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        spelled("own").alias("fingerprint"),
        spelled("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"),
        likeness("own", "next_own").alias("near_next"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 5 nearest other vectors of every fiftieth embedding."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and check that they give it back."""
    encoder = PieceEncoder(_vocabulary("piece_bpe_32k.model"))
    docs = _table(spark, tables_dir, "documents")
    return encode_pieces(docs, encoder, decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_pieces"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every conversation that no longer one begins with."""
    return render_chat(maximal_conversations(_table(spark, tables_dir, "conversations")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity, having learned from four fifths of the labels."""
    docs, held_out = _table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    found = score_toxicity(docs, train_toxicity_model(docs.where(~held_out), labels.where(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", held_out.alias("held_out"), "score", predicted, "clauses")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a SentencePiece vocabulary in every document."""
    aligner = Aligner(
        ByteTokenizer(_vocabulary("byte_bpe_50k.json")), PieceTokenizer(_vocabulary("piece_bpe_32k.model"))
    )
    return align_documents(_table(spark, tables_dir, "documents"), aligner, digest=True).withColumnRenamed(
        "groups", "groups_sha256"
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten every usable embedding along the 16 widest directions, one row for each."""
    found = whiten(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", components=16)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "axis")
    # The exact sum has more digits than a bigint holds once there are some hundred million vectors.
    deviation = F.expr("try_cast(deviation as bigint)").alias("deviation")
    return found.select("vec_id", "n", deviation, "identity_error", each).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "axis.whitened",
        "axis.explained",
        "identity_error",
    )

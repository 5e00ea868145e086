"""Predefined queries, each applying one operator to a whole table in a data directory.

The directory holds `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic) and `pages` (page_id, url, html).
Vocabulary files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    octet_length,
    sha2,
    size,
)

from tierflow.errors import ConfigurationError
from tierflow.llm.exact_dedup import find_duplicate_groups
from tierflow.llm.html_extraction import extract_pages
from tierflow.llm.jaccard_join import Similarity, similar_groups
from tierflow.llm.line_dedup import dedup_lines
from tierflow.llm.packing import pack_documents
from tierflow.llm.repetition import evaluate_repetition
from tierflow.llm.rule_ensemble import fit_rule_ensemble
from tierflow.llm.sentence_pieces import PieceModel, segment_documents
from tierflow.llm.suffix_dedup import cut_repeats
from tierflow.llm.toxicity import fit_toxicity
from tierflow.sources.datasets import dataset_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, flagging scores of 0.7 or higher."""
    docs = read_documents(spark, data_dir)
    return _with_prediction(
        fit_toxicity(docs, _training_labels(spark, data_dir, "toxic")).score(docs), 0.7
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard similarity threshold on four-word shingles."""
    return similar_groups(
        read_documents(spark, data_dir), Similarity(shingle_words=4, percent=85)
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a hash of the remaining text."""
    cleaned = dedup_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_pages(spark.read.parquet(dataset_path(data_dir, "pages")))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_repetition(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each document piece."""
    pieces = pack_documents(
        read_documents(spark, data_dir),
        vocabulary_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return with_checksums(pieces).drop("ids")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    groups = find_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def best_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the top three SentencePiece segmentations of each document, each with a round-trip check."""
    model = PieceModel(spark, vocabulary_path(PIECE_MODEL, tokenizer_dir))
    return segment_documents(read_documents(spark, data_dir), model, count=3)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte passages; return the bytes removed per document and a hash of the remaining text."""
    remaining_bytes = concat_ws("", col("kept").cast("array<string>")).cast("binary")
    return (
        cut_repeats(read_documents(spark, data_dir))
        .withColumn("kept", remaining_bytes)
        .select(
            "doc_id",
            "n_bytes",
            (col("n_bytes") - octet_length("kept")).alias("n_removed"),
            size("spans").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, flagging scores of 0.5 or higher."""
    docs = read_documents(spark, data_dir)
    return _with_prediction(
        fit_rule_ensemble(docs, _training_labels(spark, data_dir, "quality")).score(
            docs
        ),
        0.5,
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from a data directory."""
    return spark.read.parquet(dataset_path(data_dir, "documents"))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of the named vocabulary file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{directory.rstrip('/')}/{name}"


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Return packed pieces with a CRC-32 checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    """Flag the holdout set: a deterministic third of the documents whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = spark.read.parquet(dataset_path(data_dir, "labels"))
    return labels.filter(~_is_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )

"""Corpus column expressions and helpers for passing full document rows through an operator."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

# Composite key that distinguishes rows with null or duplicate ids. Rows with equal keys have the same id and text.
ROW_KEY = ("row_id", "text_hash")

_NULL_ID = -(2**63)


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Return doc_id, text, the ROW_KEY columns and the original row as a `document` struct.

    In `row_id`, a null id maps to the minimum long. Nesting the caller's columns in a struct avoids name collisions
    with an operator's columns, and Spark prunes them unless they are selected downstream.
    """
    return docs_df.select(
        doc_id(),
        text(),
        coalesce(doc_id(), lit(_NULL_ID)).alias("row_id"),
        xxhash64(text()).alias("text_hash"),
        struct("*").alias("document"),
    )


def join_row_results(
    keyed_df: DataFrame,
    results_df: DataFrame,
    how: str = "left",
    on: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Join the output of `with_row_key` to results that have at most one narrow row per join key.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return keyed_df.join(results_df.hint("shuffle_hash"), list(on), how)


def restore_docs_with_text(keyed_df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack the `document` struct, replacing its text and updating `n_chars` if present. Null text stays null."""
    document = col("document")
    document_schema = keyed_df.schema["document"].dataType
    new_text = when(document["text"].isNotNull(), new_text)
    updated_doc = document.withField("text", new_text)
    if "n_chars" in document_schema.names:
        length = F.length(new_text).cast(document_schema["n_chars"].dataType)
        updated_doc = updated_doc.withField(
            "n_chars", coalesce(length, document["n_chars"])
        )
    return keyed_df.select(updated_doc.alias("document")).select("document.*")

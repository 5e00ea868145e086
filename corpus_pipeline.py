"""Pipeline that cleans a raw corpus and packs it into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the last
preserves the `documents` schema. Stages that modify text keep every row, even if its text becomes empty.

All stages treat null text as empty and never truncate long text. Other columns pass through unchanged until packing,
regardless of their names or values, and empty input produces empty output. The quality rules drop empty texts.
Near-duplicate removal also deduplicates identical rows and keeps the smallest id in each group, with nulls last.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tierflow.llm.jaccard_join import Similarity, drop_near_duplicates
from tierflow.llm.line_dedup import drop_shared_lines
from tierflow.llm.packing import assemble_sequences, pack_documents
from tierflow.llm.queries import (
    PACKING_TOKENIZER,
    read_documents,
    vocabulary_path,
    with_checksums,
)
from tierflow.llm.repetition import drop_repetitive
from tierflow.llm.suffix_dedup import drop_repeated_passages
from tierflow.session import build_session
from tierflow.sources.tables import publish
from tierflow.sources.workspace import ScratchFolder, materialize_as_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out very short or repetitive documents."""
    return drop_repetitive(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the one with the largest id."""
    return drop_shared_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component, using an 80% Jaccard threshold on five-word shingles."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of at least 200 bytes that still occurs more than once."""
    return drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their pieces, including token `ids`, into 1,024-token sequences."""
    return with_checksums(pack_documents(docs, vocabulary_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the `documents` table in `sf_dir`, materializing each stage's output in shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchFolder(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_as_table(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and publish the padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the table to write")
    args = parser.parse_args()
    publish(
        assemble_sequences(run(build_session("corpus pipeline"), args.data_dir)),
        args.output,
    )


if __name__ == "__main__":
    main()

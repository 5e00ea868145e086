"""Bounded sampling of labeled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tierflow.llm import corpus
from tierflow.llm.tasks import apply_arrow_udf
from tierflow.llm.words import shingle_sets
from tierflow.operators.dedup import earliest_per_key
from tierflow.operators.joins import broadcast_if_small
from tierflow.sources.workspace import measure

MAX_EXAMPLES = 50_000

_SKETCH_SHINGLE_WORDS = 3
_SKETCH_SIZE = 2


def sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return doc_id, text and label for at most `max_examples` documents, sampled by a hash of the id.

    `labels_df` has the columns doc_id and label. Rows with a null id or a label other than 0 or 1 are ignored, as
    are documents with conflicting labels. Only a few documents are sampled from each cluster of exact and near
    duplicates, so that the classifier does not overfit to a heavily duplicated text.
    """
    valid_labels_df = (
        labels_df.select(corpus.doc_id(), col("label").cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .select("doc_id", "label", (xxhash64("doc_id") / 2.0**64 + 0.5).alias("lot"))
    )
    # Prefilter so that only about 2 * max_examples rows reach the task that selects the smallest hashes.
    candidates_df = valid_labels_df.filter(
        col("lot") * valid_labels_df.count() <= 2 * max_examples
    )
    sampled_df = candidates_df.orderBy("lot", "doc_id").limit(max_examples).drop("lot")
    examples_df = docs_df.select(corpus.doc_id(), corpus.text()).join(
        broadcast_if_small(measure(sampled_df)), "doc_id"
    )
    sketched_df = examples_df.withColumn(
        "family", apply_arrow_udf(_minhash_sketch, "long", col("text"))
    )
    return earliest_per_key(sketched_df, ["family", "label"], ["doc_id", "text"]).drop(
        "family"
    )


def _minhash_sketch(texts: pa.Array) -> pa.Array:
    """XOR each text's smallest shingle hashes into a fingerprint that near duplicates are likely to share."""
    shingle_hashes = shingle_sets(texts, _SKETCH_SHINGLE_WORDS)
    return pa.array(
        [np.bitwise_xor.reduce(shingles[:_SKETCH_SIZE]) for shingles in shingle_hashes],
        pa.int64(),
    )

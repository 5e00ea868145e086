"""N-best SentencePiece encoding of whole texts, as used for subword regularisation, and decoding.

No piece crosses a word boundary, so a text splits into chunks that can be segmented independently. A task runs the
forward Viterbi pass once per distinct chunk in a batch. The N best segmentations of a text differ from the best only
in the N - 1 chunks with the smallest margin between their top two scores. A backward A* search over those chunks
yields the segmentations in order.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, posexplode_outer, sha2

from tierflow.llm import corpus
from tierflow.llm.arrays import RaggedArray, to_byte_strings, run_start_mask
from tierflow.llm.piece_lattice import SCORE_UNIT, Lattice, Vocabulary
from tierflow.llm.tasks import apply_arrow_udf, struct_array
from tierflow.llm.tokenizing import broadcast_file

# Chunks are batched into lattices of about this many bytes to bound memory usage on very long texts.
_LATTICE_BYTES = 2**18


class PieceModel:
    """Column functions for a SentencePiece model file, which is broadcast to the executors once."""

    def __init__(self, spark: SparkSession, path: str):
        self._model = broadcast_file(spark, path)

    def encode(self, text: Column, count: int = 1) -> Column:
        """Return up to `count` top-scoring segmentations as an array of (score, ids), best first.

        The score is the sum of the pieces' log probabilities. For a BPE model, the top-scoring segmentation may
        differ from the one its merges produce. Tie-breaking depends only on the text.
        A null or empty text yields a single segmentation with no ids.
        """
        if count < 1:
            raise ValueError("at least one segmentation must be asked for")
        model = self._model
        return apply_arrow_udf(
            lambda texts: _encode(texts, _load_vocabulary(model.value), count),
            "array<struct<score: double, ids: array<int>>>",
            text,
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. With byte pieces and no normalisation, the round trip is lossless.

        A null array decodes to an empty string. Control ids are skipped, null or out-of-vocabulary ids decode to the
        model's unknown symbol, and invalid UTF-8 bytes become U+FFFD.
        """
        model = self._model
        decoded = apply_arrow_udf(
            lambda id_lists: _decode(id_lists, _load_vocabulary(model.value)),
            "binary",
            ids,
        )
        return make_valid_utf8(decoded.cast("string"))


def segment_documents(docs_df: DataFrame, model: PieceModel, count: int) -> DataFrame:
    """Return one row per segmentation of each document's full text: doc_id, 1-based rank, score, ids and `round_trip`.

    `round_trip` is true if the ids decode to the original text. See `PieceModel.encode` for null texts and ties. Rows
    are processed independently, so document ids may be null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    encoded_df = docs_df.select(corpus.doc_id(), corpus.text()).select(
        "doc_id",
        sha2("text", 256).alias("digest"),
        model.encode(col("text"), count).alias("found"),
    )
    ranked_df = encoded_df.select(
        "doc_id", "digest", posexplode_outer("found").alias("place", "segmentation")
    )
    return ranked_df.select(
        "doc_id",
        (col("place") + 1).alias("rank"),
        "segmentation.*",
        (sha2(model.decode(col("segmentation.ids")), 256) == col("digest")).alias(
            "round_trip"
        ),
    )


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _encode(column: pa.Array, vocabulary: Vocabulary, count: int) -> pa.Array:
    texts = RaggedArray.of_bytes(
        [
            vocabulary.normalise(text.decode(errors="replace"))
            for text in to_byte_strings(column)
        ]
    )
    chunks = RaggedArray(texts.values, vocabulary.chunk_borders(texts))
    best_ids, chunk_scores, margins = _best_paths(chunks, vocabulary)
    text_margins = RaggedArray(margins, np.searchsorted(chunks.offsets, texts.offsets))
    best_scores = text_margins.reduce(np.add, chunk_scores).tolist()

    candidates = [
        offset + _smallest_k_indices(row, count - 1)
        for offset, row in zip(text_margins.offsets, text_margins)
    ]
    candidates = RaggedArray.of_lengths(
        np.concatenate(candidates), [len(row) for row in candidates]
    )
    lattice = Lattice(vocabulary, chunks.take(candidates.values))

    scores, segmentations, offsets = [], [], [0]
    for row, (start, stop) in enumerate(
        zip(
            best_ids.offsets[text_margins.offsets],
            best_ids.offsets[text_margins.offsets[1:]],
        )
    ):
        fixed_spans = zip(
            [start, *best_ids.offsets[candidates[row] + 1]],
            [*best_ids.offsets[candidates[row]], stop],
        )
        parts = [None] * (2 * len(candidates[row]) + 1)
        parts[::2] = [best_ids.values[left:right] for left, right in fixed_spans]
        for loss, variants in lattice.search(
            candidates.offsets[row], candidates.offsets[row + 1], count
        ):
            parts[1::2] = variants
            segmentations.append(np.concatenate(parts, dtype=np.int32))
            scores.append((best_scores[row] - loss) / SCORE_UNIT)
        offsets.append(len(scores))
    ids = RaggedArray.of_lengths(
        np.concatenate(segmentations), [len(ids) for ids in segmentations]
    )
    return pa.ListArray.from_arrays(
        offsets, struct_array(score=scores, ids=ids.to_lists())
    )


def _best_paths(
    chunks: RaggedArray, vocabulary: Vocabulary
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Run `Lattice.best_paths` in batches over the deduplicated chunks and return a result for every input chunk."""
    inverse_indices, unique_chunks = chunks.distinct()
    unique_chunks = RaggedArray.of_texts(unique_chunks)
    batch_boundaries = np.flatnonzero(
        run_start_mask(unique_chunks.offsets[:-1] // _LATTICE_BYTES)
    )[1:]
    batches = np.split(np.arange(len(unique_chunks)), batch_boundaries)
    paths, scores, margins = zip(
        *(
            Lattice(vocabulary, unique_chunks.take(batch)).best_paths()
            for batch in batches
        )
    )
    ids = RaggedArray.of_lengths(
        np.concatenate([part.values for part in paths]),
        np.concatenate([part.lengths for part in paths]),
    )
    return (
        ids.take(inverse_indices),
        np.concatenate(scores)[inverse_indices],
        np.concatenate(margins)[inverse_indices],
    )


def _smallest_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` smallest values, in index order. Ties go to the lower index."""
    if len(values) <= count:
        return np.arange(len(values))
    candidate_indices = np.flatnonzero(values <= np.partition(values, count)[count])
    return np.sort(
        candidate_indices[np.argsort(values[candidate_indices], kind="stable")[:count]]
    )


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = RaggedArray.of_lists(id_lists, fill=vocabulary.unknown_id)
    valid_ids = np.where(
        (ids.values >= 0) & (ids.values < vocabulary.size),
        ids.values,
        vocabulary.unknown_id,
    )
    pieces = pa.LargeListArray.from_arrays(
        ids.offsets, vocabulary.surfaces.to_binary().take(valid_ids)
    )
    texts = to_byte_strings(pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())))
    return pa.array(
        [text.removeprefix(b" " * vocabulary.adds_space) for text in texts], pa.binary()
    )

"""Pack tokenised documents into training sequences using harmonic bin packing (Lee and Lee, JACM 1985).

A piece is in size class k if k such pieces fit in a sequence but k + 1 do not, and a class k sequence holds exactly k
pieces. Pieces are classified independently, so each task packs its own partition in a streaming pass, with no shuffle
and at most one open sequence per size class in memory.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tierflow.llm import corpus
from tierflow.llm.arrays import RaggedArray
from tierflow.llm.tasks import Batches, Columns, map_batches
from tierflow.llm.tokenizing import ID_TYPE, Encoder, broadcast_file

ID_BYTES = np.dtype(ID_TYPE).itemsize

_TOKENS_PER_BATCH = 2**19
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


class Piece(NamedTuple):
    """A slice of `length` consecutive token ids from a document, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPackingRule:
    """Pack sequences of `capacity` tokens, allowing each piece to leave up to `slack` tokens of its slot unused.

    Less slack means less padding but more splits. With a slack of half the capacity, only documents longer than a
    sequence are split.
    """

    capacity: int = 1024
    slack: int = 8

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.slack < 0:
            raise ValueError("the capacity must be positive and the slack not negative")

    def cut(self, n_tokens: int) -> Iterator[int]:
        """Yield the lengths of a document's pieces.

        If the remainder is too long or would waste more than `slack`, split off a full slot of the next size class.
        """
        while n_tokens:
            size_class = self.capacity // n_tokens
            fits = size_class and self.capacity // size_class - n_tokens <= self.slack
            length = n_tokens if fits else self.capacity // (size_class + 1)
            yield length
            n_tokens -= length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack pieces into sequences by size class, then repack incomplete sequences using first-fit decreasing."""
        open_sequences = defaultdict(list)
        for piece in pieces:
            size_class = self.capacity // piece.length
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)

        sequences, free_space = [], []
        for piece in sorted(
            chain(*open_sequences.values()), key=lambda piece: -piece.length
        ):
            index = next(
                (
                    i
                    for i, available in enumerate(free_space)
                    if available >= piece.length
                ),
                len(free_space),
            )
            if index == len(free_space):
                sequences.append([])
                free_space.append(self.capacity)
            sequences[index].append(piece)
            free_space[index] -= piece.length
        yield from sequences


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    rule: HarmonicPackingRule = HarmonicPackingRule(),
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append `eos_id`, and assign every token to exactly one piece of one sequence.

    Returns one row per piece: doc_id, start (token offset in the document), length, doc_tokens, ids (little-endian
    uint32), sequence_id and offset (position in the sequence, contiguous from 0). Sequence ids are unique but not
    consecutive.

    Null or empty text produces only the EOS token, and long texts are split into as many pieces as needed. Every row
    is packed, even with a null or duplicate id. Each partition is sorted by id and text, so task retries produce the
    same sequences. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_file(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        sequences = enumerate(
            rule.fill(
                _tokenize_into_pieces(
                    batches, Encoder(tokenizer_broadcast.value), rule, eos_id
                )
            )
        )
        for sequence_batch in batched(
            sequences, max(1, _TOKENS_PER_BATCH // rule.capacity)
        ):
            rows = [
                row
                for sequence_id, pieces in sequence_batch
                for row in _place_in_sequence(sequence_id, pieces)
            ]
            yield dict(zip([*Piece._fields, "sequence_id", "offset"], zip(*rows)))

    sorted_docs = docs.select(corpus.doc_id(), corpus.text()).sortWithinPartitions(
        "doc_id", "text"
    )
    partition_base = shiftleft(spark_partition_id().cast("long"), 32)
    pieces = map_batches(sorted_docs, pack_partition, _PIECE_SCHEMA)
    return pieces.withColumn("sequence_id", partition_base + col("sequence_id"))


def assemble_sequences(
    pieces: DataFrame, capacity: int = HarmonicPackingRule.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: sequence_id, n_tokens, piece `offsets` and token `ids`.

    Sequences are padded to `capacity`, except those whose length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_ids = rpad(
        ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def _tokenize_into_pieces(
    batches: Batches, encoder: Encoder, rule: HarmonicPackingRule, eos_id: int
) -> Iterator[Piece]:
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(),
            encoder.encode(RaggedArray.of_texts(batch["text"])),
        ):
            token_bytes = token_ids.tobytes() + eos_bytes
            n_tokens = len(token_ids) + 1
            start = 0
            for length in rule.cut(n_tokens):
                yield Piece(
                    doc_id,
                    start,
                    length,
                    n_tokens,
                    token_bytes[start * ID_BYTES : (start + length) * ID_BYTES],
                )
                start += length


def _place_in_sequence(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield *piece, sequence_id, offset
        offset += piece.length

"""Encode texts as token ids using a `tokenizers` file, caching the result for each distinct word."""

import os
import posixpath
import re
import string
import sys
from functools import lru_cache
from itertools import batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers
from tokenizers.pre_tokenizers import ByteLevel

from tierflow.errors import ConfigurationError
from tierflow.llm.arrays import RaggedArray, to_byte_strings, isin_bytes
from tierflow.llm.words import WHITE_SPACE
from tierflow.sources.folders import Folder

ID_TYPE = "<u4"
MAX_VOCABULARY_BYTES = 64 * 2**20

# Size limit of an encoder's word cache, at about 40 bytes per entry. Appending to the cache copies it.
_CACHE_BYTES = 32 * 2**20
_CHUNKS_PER_CALL = 4096

# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = b"\xc2\x80\x81\x9a\xa0"

# Converts text to the byte-level model's alphabet, with one character per byte.
_to_byte_level_chars = normalizers.ByteLevel().normalize_str


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file to the executors. A path without a scheme is local to the submitting machine."""
    folder, name = posixpath.split(
        path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    content = Folder(spark, folder).read_bytes(name)
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ConfigurationError(
            f"{path} has {len(content)} bytes, too many to send to every executor"
        )
    return spark.sparkContext.broadcast(content)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, many times faster.

    A byte-level tokenizer pre-tokenizes with a fixed regex and never merges across the splits. Texts are chunked where
    that regex is guaranteed to split, and only uncached chunks are tokenized. Most are single words, which skip
    pre-tokenization and go straight to the model. Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = _load_tokenizer(definition)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        # An added token splits any word that contains it, which calling the model directly would miss.
        splits_words = any(
            token.content == " " or _is_word(token.content) for token in added_tokens
        )
        self._keeps_words = self._can_cut and not splits_words
        self._forget()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each row of UTF-8 bytes as a row of token ids."""
        boundaries = self._chunk_borders(texts)
        chunk_indices, chunks = RaggedArray(texts.values, boundaries).distinct()
        ids = self._encode_chunks(chunks).take(chunk_indices)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _chunk_borders(self, texts: RaggedArray) -> np.ndarray:
        """Return chunk offsets: at text boundaries, where whitespace starts, and at punctuation after a letter or digit."""
        data = texts.values
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self._can_cut:
            alphanumeric = isin_bytes(
                data, (string.ascii_letters + string.digits).encode()
            )
            punctuation = isin_bytes(data, string.punctuation.encode())
            not_space = (
                alphanumeric
                | punctuation
                | (data >= 0x80) & ~np.roll(isin_bytes(data, _WIDE_SPACE_BYTES), 1)
            )
            is_boundary[1:-1] = (
                not_space[:-1] & isin_bytes(data, WHITE_SPACE)[1:]
                | alphanumeric[:-1] & punctuation[1:]
            )
            for pattern in self._added_tokens:
                for match in pattern.finditer(data):
                    is_boundary[match.start() : match.end() + 1] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        # Use the batch as the build side, so the hash table holds only its chunks rather than the whole cache.
        chunk_indices = pc.index_in(self._known, value_set=chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            chunk_indices.is_valid()
        ).to_numpy()

        is_cache_miss = cache_indices < 0
        uncached = chunks.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._known) + np.arange(len(uncached))
        new_ids = map(
            self._tokenize, batched(to_byte_strings(uncached), _CHUNKS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known = pa.concat_arrays([self._known, uncached])
        return RaggedArray.of_lists(self._known_ids.take(cache_indices))

    def _tokenize(self, chunks: tuple[bytes, ...]) -> pa.Array:
        strings = [chunk.decode(errors="replace") for chunk in chunks]
        if not self._keeps_words:
            return self._tokenize_texts(strings)
        word_mask = np.fromiter(map(_is_word, strings), bool, len(strings))
        word_tokens = self._tokenize_words(list(compress(strings, word_mask.tolist())))
        non_word_tokens = self._tokenize_texts(
            list(compress(strings, (~word_mask).tolist()))
        )
        input_order = (
            np.where(
                word_mask,
                np.cumsum(word_mask),
                len(word_tokens) + np.cumsum(~word_mask),
            )
            - 1
        )
        return pa.concat_arrays([word_tokens, non_word_tokens]).take(input_order)

    def _tokenize_words(self, words: list[str]) -> pa.Array:
        """Tokenize words with the model directly, since pre-tokenization and offset tracking cost more than the merges."""
        byte_level_words = _to_byte_level_chars("\n".join([*words, ""])).split(
            _to_byte_level_chars("\n")
        )[:-1]
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, byte_level_words):
            for token in tokens:
                ids.append(token.id)
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, ID_TYPE), np.array(offsets)).to_lists()

    def _tokenize_texts(self, strings: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(strings)
        )
        return RaggedArray.of_lengths(
            np.array(encoding.ids, ID_TYPE), token_counts
        ).to_lists()


def _is_word(text: str) -> bool:
    """Check whether the text is all letters, with an optional leading space. The byte-level regex never splits these."""
    return text.removeprefix(" ").isalpha() and (
        text.isascii() or _tokenizer_unicode_is_current()
    )


@lru_cache(maxsize=1)
def _tokenizer_unicode_is_current() -> bool:
    """Return False if `tokenizers` uses an older Unicode version than Python, and so splits words at newer letters."""
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    return len(ByteLevel().pre_tokenize_str(letters)) == 1


@lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer shared by all tasks in a Python worker, since each new instance would leak a few megabytes."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer

"""A SentencePiece vocabulary and its segmentation lattice over a batch of words."""

from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from tierflow.llm.arrays import RaggedArray, prefix_sums

# Scores are fixed-point integers in units of 1 / SCORE_UNIT, so sums are exact and order-independent.
SCORE_UNIT = 2**20
IMPOSSIBLE_SCORE = -(2**60)

_SPACE_MARK = "▁"
# Score penalty for an unknown character relative to the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10
# Sentinel outside the Unicode range, inserted before each chunk of a lattice.
_BOUNDARY_CODE_POINT = 0x110000
_NO_PIECE = -1


class Vocabulary:
    """The pieces of a SentencePiece model and their log probabilities.

    Unigram models store these directly. BPE models only store frequency ranks, so they are estimated with Zipf's law.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self.size = len(processor)
        self.unknown_id = processor.unk_id()
        self.adds_space = processor.normalize("a") != "a"
        tokens = processor.id_to_piece(list(range(self.size)))
        self._byte_ids = {
            int(token[3:5], 16): piece_id
            for piece_id, token in enumerate(tokens)
            if processor.is_byte(piece_id)
        }
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            piece_id: token.replace(_SPACE_MARK, " ")
            for piece_id, token in enumerate(tokens)
            if not any(check(piece_id) for check in reserved_checks)
        }

        surfaces = {piece_id: text.encode() for piece_id, text in pieces.items()}
        self._joins = _joinable_bytes(list(surfaces.values()))
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in self._byte_ids.items()
        }
        surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        self.surfaces = RaggedArray.of_bytes(
            [surfaces.get(piece_id, b"") for piece_id in range(self.size)]
        )

        scores = self._log_probabilities(list(pieces))
        self.scores = np.zeros(self.size, np.int64)
        self.scores[list(pieces)] = np.round(scores * SCORE_UNIT)
        self.unknown_score = self.scores.min() - _UNKNOWN_PENALTY * SCORE_UNIT
        self._moves, self.piece_at = _build_trie(pieces)

    def normalise(self, text: str) -> bytes:
        """Apply the model's normalisation, keeping literal space markers distinct from spaces where possible."""
        normalised = self._processor.normalize(text)
        prefixed = " " * self.adds_space + text
        preserve_markers = (
            _SPACE_MARK in text
            and self._byte_ids
            and normalised == prefixed.replace(" ", _SPACE_MARK)
        )
        return (
            prefixed if preserve_markers else normalised.replace(_SPACE_MARK, " ")
        ).encode()

    def chunk_borders(self, texts: RaggedArray) -> np.ndarray:
        """Return the offsets in normalised texts that no piece can span, which are boundaries in every segmentation."""
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = ~self._joins[
            texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
        ]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each trie state by one character. State 0 is the root, and is also returned if nothing matches."""
        return (
            self._moves.get_indexer(states * (_BOUNDARY_CODE_POINT + 1) + code_points)
            + 1
        )

    def spell_unknown(self, code_point: int) -> list[int]:
        """Encode an out-of-vocabulary character using byte fallback if available, otherwise as the unknown id."""
        return (
            [self._byte_ids[byte] for byte in chr(code_point).encode()]
            if self._byte_ids
            else [self.unknown_id]
        )

    def _log_probabilities(self, piece_ids: list[int]) -> np.ndarray:
        scores = np.array(self._processor.get_score(piece_ids))
        if (scores != np.round(scores)).any():
            return scores
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        return np.log(weights / weights.sum())


class Lattice:
    """All segmentations of a batch of text chunks, with the forward Viterbi score of each node.

    A chunk has a start node and one node after each character. `_edges[node, n - 1]` is the id of the n-character piece
    that ends at a node. Unknown characters are treated as pieces, with ids following those of the vocabulary.
    """

    def __init__(self, vocabulary: Vocabulary, chunks: RaggedArray):
        lengths = chunks.code_points()
        code_points = np.frombuffer(
            chunks.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._nodes = RaggedArray.of_lengths(
            np.insert(code_points, prefix_sums(lengths)[:-1], _BOUNDARY_CODE_POINT),
            lengths + 1,
        )
        self._edges = _match_pieces(vocabulary, self._nodes.values)

        is_unknown = (self._edges[:, 0] == _NO_PIECE) & (
            self._nodes.values != _BOUNDARY_CODE_POINT
        )
        unknown_code_points, unknown_indices = np.unique(
            self._nodes.values[is_unknown], return_inverse=True
        )
        self._edges[is_unknown, 0] = vocabulary.size + unknown_indices
        fallback_ids = [
            vocabulary.spell_unknown(code_point)
            for code_point in unknown_code_points.tolist()
        ]
        self._ids = RaggedArray.of_lengths(
            np.concatenate([np.arange(vocabulary.size), *fallback_ids], dtype=np.int32),
            np.append(
                np.ones(vocabulary.size, np.int64),
                np.fromiter(map(len, fallback_ids), np.int64),
            ),
        )
        self._scores = np.concatenate(
            [
                vocabulary.scores,
                np.full(len(fallback_ids), vocabulary.unknown_score),
                [IMPOSSIBLE_SCORE],
            ]
        )
        self._forward, self._last_length, self._lead = self._viterbi()

    def best_paths(self) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the token ids and score of each chunk's best segmentation, and its margin over the second best."""
        end_nodes = self._nodes.offsets[1:] - 1
        on_path = np.zeros(len(self._edges), bool)
        nodes = end_nodes
        while len(nodes := nodes[self._last_length[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self._last_length[nodes]
        paths = RaggedArray.of_lengths(
            np.flatnonzero(on_path), self._nodes.reduce(np.add, on_path)
        )
        ids = self._ids.take(
            self._edges[paths.values, self._last_length[paths.values] - 1]
        )
        margins = paths.reduce(np.minimum, self._lead[paths.values])
        return (
            RaggedArray(ids.values, ids.offsets[paths.offsets]),
            self._forward[end_nodes],
            margins,
        )

    def search(
        self, start: int, stop: int, n_best: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the `n_best` joint segmentations of chunks [start, stop) as (score gap to the best, ids per chunk).

        A* runs backward from the last node, using the forward Viterbi score as an exact heuristic. Each agenda entry
        therefore extends to a complete path with the same score, so entries beyond the first `n_best` can be pruned.
        """
        if start == stop:
            yield 0, []
            return
        start_node = int(self._nodes.offsets[start])
        incoming_edges = cache(self._steps_into)
        agenda = [(0, int(self._nodes.offsets[stop]) - 1, None)]
        while agenda:
            score_gap, node, path = agenda.pop(0)
            if node == start_node:
                yield score_gap, self._spell(path)
                n_best -= 1
                continue
            agenda += [
                (score_gap + cost, source, (piece_id, path))
                for cost, source, piece_id in incoming_edges(node)
            ]
            agenda.sort(key=itemgetter(0, 1))
            del agenda[n_best:]

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best forward score, last piece length, and margin over the second-best incoming edge."""
        forward, last_length, margins = np.zeros((3, len(self._edges)), np.int64)
        nodes = self._nodes.offsets[:-1]
        end_nodes = self._nodes.offsets[1:] - 1
        depth = 0
        while (is_active := nodes < end_nodes).any():
            nodes = nodes[is_active] + 1
            end_nodes = end_nodes[is_active]
            depth = depth + 1
            max_length = min(depth, self._edges.shape[1])
            scores = (
                forward[nodes[:, None] - np.arange(1, max_length + 1)]
                + self._scores[self._edges[nodes, :max_length]]
            )
            best_indices = np.arange(len(nodes)), scores.argmax(axis=1)
            forward[nodes], last_length[nodes] = (
                scores[best_indices],
                best_indices[1] + 1,
            )
            scores[best_indices] = IMPOSSIBLE_SCORE
            margins[nodes] = forward[nodes] - scores.max(axis=1)
        return forward, last_length, margins

    def _steps_into(self, node: int) -> list[tuple[int, int, int]]:
        """Return a node's incoming edges as (score gap to the best edge, source node, piece id)."""
        forward_score = self._forward.item
        piece_score = self._scores.item
        edges = [
            (
                forward_score(node)
                - forward_score(node - length)
                - piece_score(piece_id),
                node - length,
                piece_id,
            )
            for length, piece_id in enumerate(self._edges[node].tolist(), 1)
            if piece_id != _NO_PIECE
        ]
        return edges or [(0, node - 1, _NO_PIECE)]

    def _spell(self, path: tuple | None) -> list[list[int]]:
        chunks = [[]]
        while path:
            piece_id, path = path
            if piece_id == _NO_PIECE:
                chunks.append([])
            else:
                chunks[-1] += self._ids[piece_id].tolist()
        return chunks


def _joinable_bytes(surfaces: list[bytes]) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that can occur within a single piece or UTF-8 character."""
    is_joinable = np.zeros((256, 256), bool)
    is_joinable[:, 0x80:0xC0] = True
    for left, right in {
        pair for surface in surfaces for pair in zip(surface, surface[1:])
    }:
        is_joinable[left, right] = True
    return is_joinable.ravel()


def _build_trie(pieces: dict[int, str]) -> tuple[pd.Index, np.ndarray]:
    """Return the (state, character) transitions, where the n-th leads to state n, and the piece ending at each state."""
    transitions, piece_by_state = {}, {}
    for piece_id, text in pieces.items():
        state = 0
        for character in text:
            state = transitions.setdefault(
                state * (_BOUNDARY_CODE_POINT + 1) + ord(character),
                len(transitions) + 1,
            )
        piece_by_state[state] = piece_id
    return pd.Index(list(transitions)), np.array(
        [piece_by_state.get(state, _NO_PIECE) for state in range(len(transitions) + 1)],
        np.int32,
    )


def _match_pieces(vocabulary: Vocabulary, code_points: np.ndarray) -> np.ndarray:
    """Traverse the trie from all positions at once. Entry [i, n - 1] is the id of the n-character piece ending at i."""
    padded = np.append(code_points, _BOUNDARY_CODE_POINT)
    columns = []
    positions = np.arange(len(code_points))
    states = np.zeros(len(code_points), np.int64)
    while len(positions) or not columns:
        states = vocabulary.step(states, padded[positions])
        positions = positions[states > 0]
        states = states[states > 0]
        columns.append(np.full(len(code_points), _NO_PIECE, np.int32))
        columns[-1][positions] = vocabulary.piece_at[states]
        positions = positions + 1
    return np.stack(columns, axis=1)

"""Forward filtering and backward sampling over a SentencePiece lattice (Kudo, 2018).

The lattice has a node after every byte and an edge for every matching piece. It splits into
independent, roughly word-sized segments wherever no piece contains two adjacent bytes. The forward
pass runs once per distinct segment, and the backward pass once per occurrence. Both passes are
vectorised across all segments in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from doorstep.llm.arrays import split_texts, flatten_bytes, run_offsets, splitmix64

_SPACE_MARK = "▁"
# The trie consumes one nibble per step. A node is the offset of its 16 children; 0 means no match.
_FANOUT = _ROOT = 16
# SplitMix64 increment. The n-th output can be computed without generating the earlier ones.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_START = -1
# A lattice uses about 80 times as much memory as its input text.
_LATTICE_BYTES = 1 << 20


@dataclass(frozen=True)
class _Lattice:
    """Lattice edges grouped by end byte, for backward sampling."""

    first_edge: np.ndarray
    """Index of the first edge ending at each byte."""
    piece: np.ndarray
    source: np.ndarray
    """Index of the byte preceding the piece, or ``_START``."""
    chance: np.ndarray
    """Probability of the edge given its end node. A node's last edge absorbs the remaining mass."""


class PieceModel:
    """SentencePiece vocabulary with byte fallback. Text is not normalised, so it round-trips."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        tokens = [
            model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size())
        ]
        piece_bytes = [b""] * len(tokens)
        normal_ids = []
        self._byte_piece = np.full(256, -1, np.int32)
        for piece_id, token in enumerate(tokens):
            if model.is_byte(piece_id):
                piece_bytes[piece_id] = bytes([int(token[1:-1], 16)])
                self._byte_piece[piece_bytes[piece_id][0]] = piece_id
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes[piece_id] = token.replace(_SPACE_MARK, " ").encode()
                normal_ids.append(piece_id)
        if (self._byte_piece < 0).any():
            raise ValueError("lossless encoding needs a model with byte fallback")

        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.log_weights = np.zeros(len(tokens))
        self.log_weights[normal_ids] = _log_weights(
            np.array([model.get_score(p) for p in normal_ids])
        )
        self.log_weights[self._byte_piece] = self.log_weights.min()
        self._sizes = np.array([len(encoded) for encoded in piece_bytes])
        self._is_character = np.array([len(token) == 1 for token in tokens])
        self._trie, self._piece_at = _build_reversed_trie(
            {piece_bytes[p]: p for p in normal_ids}
        )
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        for pair in {
            pair for piece_id in normal_ids for pair in pairwise(piece_bytes[piece_id])
        }:
            self._cuts[pair] = False

    def sample(
        self, texts: pa.Array, seeds: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation of each text.

        A segmentation's probability is proportional to the product of its piece weights, raised to
        the power ``alpha``. Each random draw depends only on the text's seed and the position in
        the text. Returns the flattened piece ids and each text's offset into them.
        """
        data, offsets = flatten_bytes(texts)
        streams = seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * _GOLDEN_GAMMA
        sampled_ids = np.full(len(data), -1, np.int32)
        for segments, boundaries in split_texts(
            data, offsets, self._cuts.take, _LATTICE_BYTES
        ):
            distinct_data, distinct_offsets = flatten_bytes(segments.dictionary)
            lattice = self._filter_forward(distinct_data, distinct_offsets, alpha)
            position = boundaries[1:] - 1
            node = distinct_offsets[1:].take(segments.indices.to_numpy()) - 1
            stream = np.repeat(streams, np.diff(np.searchsorted(position, offsets)))
            for ends, piece_ids in self._sample_backward(
                lattice, node, position, stream
            ):
                sampled_ids[ends] = piece_ids
        ends = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids.take(ends), np.searchsorted(ends, offsets)

    def _sample_backward(
        self,
        lattice: _Lattice,
        node: np.ndarray,
        position: np.ndarray,
        stream: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sample each segment from end to start, yielding end positions and piece ids per step."""
        while len(position):
            uniform = (
                splitmix64(stream + position.view(np.uint64) * _GOLDEN_GAMMA) >> 11
            ) * 2.0**-53
            edge = _sample_edges(lattice, node, uniform)
            piece_id = lattice.piece.take(edge)
            yield position, piece_id
            position, node = position - self._sizes.take(piece_id), lattice.source.take(
                edge
            )
            active = np.flatnonzero(node != _START)
            position, node, stream = (
                array.take(active) for array in (position, node, stream)
            )

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> _Lattice:
        depth = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
        end, piece_id = self._matches(data, depth)
        order = np.argsort(depth[end] * len(data) + end, kind="stable")
        end, piece_id = end[order], piece_id[order]
        size = self._sizes[piece_id]
        source = np.where(size == depth[end], _START, end - size)
        edge_offsets = run_offsets(end)
        nodes = end[edge_offsets[:-1]]

        # Log of the total weight of all paths to each byte. The extra trailing 0 is for _START.
        log_forward = np.zeros(len(data) + 1)
        edge_scores = alpha * self.log_weights[piece_id]
        for low, high in pairwise(run_offsets(depth[nodes]).tolist()):
            level = slice(edge_offsets[low], edge_offsets[high])
            edge_scores[level] += log_forward[source[level]]
            level_offsets = edge_offsets[low:high] - edge_offsets[low]
            log_forward[nodes[low:high]] = np.logaddexp.reduceat(
                edge_scores[level], level_offsets
            )

        edge_probs = np.exp(edge_scores - log_forward[end])
        edge_probs[edge_offsets[1:] - 1] = np.inf
        first_edge = np.zeros(len(data), np.int64)
        first_edge[nodes] = edge_offsets[:-1]
        return _Lattice(first_edge, piece_id, source, edge_probs)

    def _matches(
        self, data: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last byte position and piece id of every edge, longest pieces first."""
        ends = []
        piece_ids = []
        has_piece = np.zeros(len(data), bool)
        end = np.arange(len(data))
        node = np.full(len(data), _ROOT, np.int32)
        size = 0
        while len(end):
            byte, size = data.take(end - size), size + 1
            node = self._trie.take(self._trie.take(node + (byte >> 4)) + (byte & 15))
            piece_id = self._piece_at.take(node // _FANOUT)
            ends.append(end[piece_id >= 0])
            piece_ids.append(piece_id[piece_id >= 0])
            has_piece[
                ends[-1][self._is_character[piece_ids[-1]], None] - np.arange(size)
            ] = True
            active = np.flatnonzero((node > 0) & (depth.take(end) > size))
            end, node = end.take(active), node.take(active)
        # Use byte fallback for characters that have no piece of their own.
        unmatched = np.flatnonzero(~has_piece)
        fallbacks = self._byte_piece[data[unmatched]]
        return np.concatenate([*ends[::-1], unmatched]), np.concatenate(
            [*piece_ids[::-1], fallbacks]
        )


def _sample_edges(
    lattice: _Lattice, node: np.ndarray, uniform: np.ndarray
) -> np.ndarray:
    """Select one incoming edge per node by inverse transform sampling."""
    edge = lattice.first_edge.take(node)
    uniform -= lattice.chance.take(edge)
    active = np.flatnonzero(uniform >= 0)
    while len(active):
        edge[active] += 1
        uniform[active] -= lattice.chance.take(edge[active])
        active = active[uniform[active] >= 0]
    return edge


def _log_weights(scores: np.ndarray) -> np.ndarray:
    """Return log probabilities: unigram scores as is, or BPE ranks converted using Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


def _build_reversed_trie(vocab: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie over the reversed piece bytes, returning each node's children and piece id."""
    children = [0] * (_ROOT + _FANOUT)
    node_piece_ids = [-1, -1]
    for piece_bytes, piece_id in vocab.items():
        node = _ROOT
        for nibble in (
            nibble for byte in reversed(piece_bytes) for nibble in divmod(byte, _FANOUT)
        ):
            if not children[node + nibble]:
                children[node + nibble] = len(children)
                children += [0] * _FANOUT
                node_piece_ids.append(-1)
            node = children[node + nibble]
        node_piece_ids[node // _FANOUT] = piece_id
    return np.array(children, np.int32), np.array(node_piece_ids, np.int32)

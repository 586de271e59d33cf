"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np

# A batch of arcs as parallel arrays: source nodes, target nodes and piece ids.
Arcs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vocabulary:
    """A trie of the subword pieces that can occur in a space-prefixed word.

    All single bytes are included as fallback pieces, so every word has a segmentation.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        valid_pieces = {piece for piece in pieces if piece and b" " not in piece[1:]}
        self.pieces = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        nodes = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        # Nodes are numbered in breadth-first order, so their transition keys are already sorted.
        transition_keys = [
            nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix
        ]
        self.steps = np.array([-1, *transition_keys, len(nodes) * 256])
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Read a ``.tiktoken`` file with one Base64-encoded piece and its rank per line."""
        lines = Path(path).read_bytes().splitlines()
        return cls(base64.b64decode(line.partition(b" ")[0]) for line in lines)


class Lattice:
    """A segmentation lattice with a node per byte boundary and an arc per matching piece."""

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]) -> None:
        self._vocabulary = vocabulary
        self._bytes = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.ends = np.cumsum(lengths + 1) - 1
        self._starts = self.ends - lengths

    def arcs(self) -> Iterator[Arcs]:
        """Yield batches of arcs in topological order, each with at most one arc per word."""
        transition_keys = self._vocabulary.steps
        piece_at = self._vocabulary.piece_at
        frontier = self._starts
        while len(frontier):
            sources = frontier
            nodes = np.zeros(len(frontier), np.int64)
            length = 0
            while len(sources):
                lookup_keys = nodes * 256 + self._bytes[sources + length]
                nodes = np.searchsorted(transition_keys, lookup_keys)
                is_match = transition_keys[nodes] == lookup_keys
                sources = sources[is_match]
                nodes = nodes[is_match]
                length = length + 1
                piece_ids = piece_at[nodes]
                if len(arc_sources := sources[piece_ids >= 0]):
                    yield arc_sources, arc_sources + length, piece_ids[piece_ids >= 0]
            frontier = frontier[self._bytes[frontier + 1] != ord(" ")] + 1

    def forward(self, log_probs: np.ndarray, arcs: Iterable[Arcs]) -> np.ndarray:
        """Return the log of the total probability of paths to each node from its word's start."""
        log_alpha = np.full(
            (len(self._bytes), *log_probs.shape[1:]), -np.inf, log_probs.dtype
        )
        log_alpha[self._starts] = 0
        for sources, targets, piece_ids in arcs:
            arc_scores = log_alpha.take(sources, axis=0) + log_probs.take(
                piece_ids, axis=0
            )
            log_alpha[targets] = np.logaddexp(
                log_alpha.take(targets, axis=0), arc_scores
            )
        return log_alpha

    def expected_counts(
        self, log_probs: np.ndarray, arcs: Sequence[Arcs], word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each segmentation by its posterior."""
        log_alpha = self.forward(log_probs, arcs)
        log_beta = np.full(len(log_alpha), -np.inf)
        log_beta[self.ends] = np.log(word_counts) - log_alpha[self.ends]
        counts = np.zeros(len(log_probs))
        for sources, targets, piece_ids in reversed(arcs):
            arc_scores = log_probs[piece_ids] + log_beta[targets]
            np.add.at(counts, piece_ids, np.exp(log_alpha[sources] + arc_scores))
            log_beta[sources] = np.logaddexp(log_beta[sources], arc_scores)
        return counts

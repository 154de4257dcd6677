"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference."""

import base64
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np

from odograph.llm import arrays


class Lattice(NamedTuple):
    """A lattice for a batch of words: one node per byte boundary, one edge per matching piece."""

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def log_likelihoods(self, edge_scores: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all of its segmentations."""
        return self._sweep(self.first_nodes, self.starts, self.ends, edge_scores)[
            self.last_nodes
        ]

    def posteriors(self, edge_scores: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word."""
        forward = self._sweep(self.first_nodes, self.starts, self.ends, edge_scores)
        backward = self._sweep(self.last_nodes, self.ends, self.starts, edge_scores)
        log_joint = forward[self.starts] + edge_scores + backward[self.ends]
        return np.exp(log_joint - forward[self.last_nodes][self.words])

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        edge_scores: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm on all words at once, one step per distance from the origin."""
        node_scores = np.zeros(
            (self.last_nodes[-1] + 1, *edge_scores.shape[1:]), edge_scores.dtype
        )
        distances = np.abs(targets - origins[self.words]).astype(np.uint16)
        order = np.argsort(targets, kind="stable")
        order = order[np.argsort(distances[order], kind="stable")]
        for edges in np.split(order, arrays.find_runs(distances[order])[0][1:]):
            run_starts, _ = arrays.find_runs(targets[edges])
            path_scores = node_scores.take(sources[edges], axis=0) + edge_scores.take(
                edges, axis=0
            )
            node_scores[targets[edges[run_starts]]] = np.logaddexp.reduceat(
                path_scores, run_starts
            )
        return node_scores


class Vocabulary:
    """A trie of byte strings. Includes all 256 single bytes so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        pieces = dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.size = len(piece_ids)
        self._steps = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.array([piece_ids.get(prefix, -1) for prefix in prefixes])

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a tiktoken rank file, in which each line starts with a Base64-encoded piece."""
        return cls(
            [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[::2]]
        )

    def lattice(self, words: Sequence[bytes]) -> Lattice:
        """Build a lattice by matching pieces at each byte offset of one or more non-empty words."""
        lengths = np.array([len(word) for word in words])
        first_nodes = arrays.counts_to_offsets(lengths + 1)[:-1]
        last_nodes = first_nodes + lengths
        data = np.frombuffer(b"\0".join(words), np.uint8)
        word, start = arrays.group_indices(lengths), arrays.concat_ranges(
            first_nodes, lengths
        )
        node, depth, edges = np.zeros_like(start), 0, []
        while len(start):
            hits, indices = arrays.lookup_sorted(
                self._steps, 256 * node + data[start + depth]
            )
            word, start, node, depth = word[hits], start[hits], indices + 1, depth + 1
            piece = self._piece_at[node]
            edges.append(
                [values[piece >= 0] for values in (word, start, start + depth, piece)]
            )
            is_active = start + depth < last_nodes[word]
            word, start, node = word[is_active], start[is_active], node[is_active]
        return Lattice(first_nodes, last_nodes, *map(np.concatenate, zip(*edges)))

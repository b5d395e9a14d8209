"""Segmentation lattices over a subword vocabulary (Kudo, ACL 2018)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count, pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from flightmart.llm.arrays import lengths_to_bounds, from_binary, ranges
from flightmart.llm.text import batch_slices

# SentencePiece's word-start marker. This module uses a leading space byte instead.
WORD_START = "▁"
# A lattice needs about 100x its input size in memory. Longer words are processed in chunks.
LATTICE_BYTES = 2**17
# Zipf-Mandelbrot shift used to convert merge ranks to probabilities.
RANK_SHIFT = 10


class PieceTrie:
    """Trie of reversed pieces, used to find all pieces that end at a given byte."""

    def __init__(self, pieces: list[bytes]):
        children, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(children, np.int64))
        self.piece_at = np.full(len(children) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))
        self.longest = max(map(len, pieces))

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or 0 if there is none."""
        return self._edges.get_indexer(nodes * 256 + data) + 1


class Lattice:
    """Segmentation lattice for a batch of words, with one arc per piece occurrence.

    Node ``i`` represents the word prefix ending at byte ``i``, and the last node is the start node
    shared by all words. The forward and backward passes are vectorised across words, one byte
    position at a time.

    For a chunk of a long word, the first nodes overlap the previous chunk and take their forward
    values from ``carry``.
    """

    def __init__(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        trie: PieceTrie,
        carry: Sequence[float] = (),
    ):
        self._carried = carry
        depth = ranges(np.zeros(len(bounds) - 1, np.int64), np.diff(bounds))
        self._nodes = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        self._layers = list(
            pairwise(lengths_to_bounds(np.bincount(depth))[len(carry) :].tolist())
        )
        self._word_ends = bounds[1:] - 1

        arcs = []
        node_rank = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        for length in count(1):
            state = trie.step(state, data[self._nodes[node_rank] - (length - 1)])
            active = np.flatnonzero(state)
            if not len(active):
                break
            node_rank = node_rank[active]
            state = state[active]
            piece = trie.piece_at[state]
            matched = np.flatnonzero(piece >= 0)
            end = self._nodes[node_rank[matched]]
            origin = np.where(depth[end] < length, len(data), end - length)
            arcs.append((node_rank[matched], origin, piece[matched]))
        node_ranks, origins, pieces = map(np.concatenate, zip(*arcs, strict=True))
        arc_order = np.argsort(node_ranks, kind="stable")
        self._origins = origins[arc_order]
        self._pieces = pieces[arc_order]
        self._arc_bounds = lengths_to_bounds(np.bincount(node_ranks))

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all segmentations."""
        return self.forward(log_probs)[self._word_ends]

    def expected_counts(self, log_probs: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Return expected piece counts over all segmentations, weighting words by ``repeats``."""
        piece_counts, _ = self.backward(log_probs, self._word_ends, repeats)
        return piece_counts

    def backward(
        self, log_probs: np.ndarray, nodes: np.ndarray, outflow: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the backward pass from ``outflow``, the expected number of paths exiting ``nodes``.

        Returns the expected piece counts and the flow entering at the nodes that overlap the
        previous chunk.
        """
        forward = self.forward(log_probs)
        ends = np.repeat(self._nodes, np.diff(self._arc_bounds))
        arc_log_probs = forward[self._origins] + log_probs[self._pieces] - forward[ends]
        flow = np.exp(np.where(ends < len(self._carried), -np.inf, arc_log_probs))
        visits = np.zeros(len(forward))
        visits[nodes] = outflow
        for start, stop in reversed(self._layers):
            arcs = slice(self._arc_bounds[start], self._arc_bounds[stop])
            flow[arcs] *= visits[ends[arcs]]
            np.add.at(visits, self._origins[arcs], flow[arcs])
        return (
            np.bincount(self._pieces, flow, len(log_probs)),
            visits[: len(self._carried)],
        )

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths to each node."""
        weights = log_probs[self._pieces]
        forward = np.zeros(len(self._nodes) + 1)
        forward[: len(self._carried)] = self._carried
        for start, stop in self._layers:
            arcs = slice(self._arc_bounds[start], self._arc_bounds[stop])
            forward[self._nodes[start:stop]] = np.logaddexp.reduceat(
                forward[self._origins[arcs]] + weights[arcs],
                self._arc_bounds[start:stop] - arcs.start,
            )
        return forward


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces, including all single bytes, with their natural log probabilities.

    ``log_probs`` has one extra entry for the end-of-text token.
    """

    pieces: list[bytes]
    log_probs: np.ndarray
    trie: PieceTrie

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary by normalising ``weights``.

        The end-of-text token and any missing single bytes get the minimum piece weight. Pieces
        that cross word boundaries are dropped because words are scored independently.
        """
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        pieces = [piece for piece in weights if piece and b" " not in piece[1:]]
        token_weights = np.array([*(weights[piece] for piece in pieces), min_weight])
        return cls(
            pieces, np.log(token_weights / token_weights.sum()), PieceTrie(pieces)
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load pieces and scores from a SentencePiece model file.

        Unigram models store log probabilities. BPE models store negated merge ranks, which are
        detected by their integer values and converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            weights = 1 / (np.clip(-scores, 0, len(model)) + RANK_SHIFT)
        else:
            weights = np.exp(scores)
        pieces = (
            piece.replace(WORD_START, " ").encode() for piece in model.id_to_piece(ids)
        )
        return cls.of(dict(zip(pieces, weights.tolist(), strict=True)))

    @property
    def end_log_prob(self) -> float:
        return float(self.log_probs[-1])

    def word_log_probs(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        result = np.empty(len(words))
        for indices, lattice in self._lattices(words):
            result[indices] = lattice.log_marginals(self.log_probs)
        for index, data in _iter_long_words(words):
            result[index] = self._carried_along(data)[-1][-1]
        return result

    def expected_counts(self, words: pa.Array, repeats: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in ``words``, given word counts ``repeats``."""
        piece_counts = np.zeros(len(self.log_probs))
        for indices, lattice in self._lattices(words):
            piece_counts += lattice.expected_counts(self.log_probs, repeats[indices])
        for index, data in _iter_long_words(words):
            outflow = repeats[[index]]
            for chunk_index, carry in reversed(
                list(enumerate(self._carried_along(data)[:-1]))
            ):
                lattice, nodes = self._stretch(data, chunk_index, carry)
                counts, outflow = lattice.backward(
                    self.log_probs, nodes[-len(outflow) :], outflow
                )
                piece_counts += counts
        return piece_counts

    def reweighted(self, uses: np.ndarray, prior_uses: float) -> "Vocabulary":
        """Return a copy with probabilities re-estimated from the piece counts in ``uses``.

        The current probabilities act as a prior with a total pseudocount of ``prior_uses``.
        """
        smoothed_counts = uses + prior_uses * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(smoothed_counts / smoothed_counts.sum()))

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, Lattice]]:
        """Yield the word indices and lattice for each batch, skipping long words."""
        indices = np.flatnonzero(~_is_long(words))
        words = words.take(indices)
        for batch_slice in batch_slices(words, LATTICE_BYTES) if len(words) else ():
            yield indices[batch_slice], Lattice(*_spelt(words[batch_slice]), self.trie)

    def _stretch(
        self, data: np.ndarray, number: int, carry: Sequence[float]
    ) -> tuple[Lattice, np.ndarray]:
        """Return the lattice for chunk ``number`` and the nodes where a later piece can start."""
        chunk = data[number * LATTICE_BYTES - len(carry) : (number + 1) * LATTICE_BYTES]
        last_nodes = np.arange(len(chunk))[-self.trie.longest :]
        return (
            Lattice(chunk, lengths_to_bounds([len(chunk)]), self.trie, carry),
            last_nodes,
        )

    def _carried_along(self, data: np.ndarray) -> list[Sequence[float]]:
        """Return the forward values entering each chunk of a long word and leaving the last."""
        carries = [()]
        for chunk_index in range(ceil(len(data) / LATTICE_BYTES)):
            lattice, last_nodes = self._stretch(data, chunk_index, carries[-1])
            carries.append(lattice.forward(self.log_probs)[last_nodes])
        return carries


def _spelt(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``words`` as a ragged byte array, prefixing each word with a space."""
    return from_binary(pc.binary_join_element_wise("", words.cast(pa.string()), " "))


def _is_long(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() > LATTICE_BYTES


def _iter_long_words(words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for index in np.flatnonzero(_is_long(words)):
        yield index, _spelt(words[index : index + 1])[0]

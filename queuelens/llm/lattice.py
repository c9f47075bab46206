"""Subword segmentation lattice for a batch of texts, with exact transition probabilities.

Texts are split into *words* at byte boundaries that no piece spans, so a text's lattice is the concatenation of its
word lattices. Identical word suffixes share a lattice, which is built once per batch.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from queuelens.llm.pieces import PieceModel

NO_EDGE = -1

# UTF-8 character length, indexed by leading byte; 0 for a continuation byte.
_CHARACTER_BYTES = np.repeat(np.int8([1, 0, 2, 3, 4]), [128, 64, 32, 16, 16])


class Lattice:
    """A lattice whose nodes are word suffixes of ``remaining`` bytes. Node 0 is the empty suffix.

    A segmentation's probability is proportional to the product of its pieces' probabilities to the power ``alpha``.
    A node's outgoing edges start at index ``first[node]``. ``log_prob`` is the log probability of an edge given its
    source node, and ``log_other`` is the log probability of taking any other edge from that node.
    """

    def __init__(self, model: PieceModel, texts: list[bytes], alpha: float):
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.word_starts, words = _split_words(
            b"".join(texts), self.offsets, model.joins
        )
        distinct_word_nodes, first_bytes, tail_nodes, self.remaining = _index_suffixes(
            words.dictionary
        )
        self.word_nodes = distinct_word_nodes.take(words.indices.to_numpy())
        self._link(_match_pieces(model, first_bytes, tail_nodes))
        self._weigh((alpha * model.log_probs).take(self.piece))

    def walk(self, uniforms: np.ndarray) -> np.ndarray:
        """Sample a path per text from one uniform per byte. Return the edge starting at each byte, or ``NO_EDGE``."""
        path = np.full(len(uniforms), NO_EDGE, np.int32)
        positions = self.word_starts
        nodes = self.word_nodes
        while len(nodes):
            edges = self.first.take(nodes)
            draws = uniforms.take(positions)
            to_advance = np.flatnonzero(draws >= self.cumulative.take(edges))
            while len(to_advance):
                edges[to_advance] += 1
                to_advance = to_advance[
                    draws[to_advance] >= self.cumulative[edges[to_advance]]
                ]
            path[positions] = edges
            nodes = self.target.take(edges)
            active = np.flatnonzero(nodes > 0)
            positions = positions.take(active) + self.length.take(edges.take(active))
            nodes = nodes.take(active)
        return path

    def _link(self, matches: list[tuple]) -> None:
        """Build the edge arrays in CSR layout, preserving the order of ``matches`` within each source node."""
        degree = np.bincount(
            np.concatenate([sources for sources, _, _ in matches]),
            minlength=len(self.remaining),
        )
        self.first = np.append(0, np.cumsum(degree))
        self.source = np.repeat(np.arange(len(degree), dtype=np.int32), degree)
        self.piece, self.target = np.empty((2, self.first[-1]), np.int32)
        next_slot = self.first.copy()
        for sources, targets, pieces in matches:
            edges = next_slot.take(sources)
            next_slot[sources], self.target[edges], self.piece[edges] = (
                edges + 1,
                targets,
                pieces,
            )
        self.length = np.repeat(self.remaining, degree) - self.remaining.take(
            self.target
        )

    def _weigh(self, scores: np.ndarray) -> None:
        """Run the backward algorithm: sum the path weights from each node, then normalise its edges by that sum."""
        log_total = np.zeros(len(self.remaining))
        level_offsets = np.flatnonzero(np.diff(self.remaining, append=-1)) + 1
        for start, end in zip(level_offsets, level_offsets[1:]):
            edges = slice(self.first[start], self.first[end])
            scores[edges] += log_total.take(self.target[edges])
            log_total[start:end] = np.logaddexp.reduceat(
                scores[edges], self.first[start:end] - edges.start
            )
        degree = np.diff(self.first)
        self.log_prob = np.subtract(scores, np.repeat(log_total, degree), out=scores)

        self.log_other = np.log(
            np.maximum(-np.expm1(self.log_prob), np.finfo(float).tiny)
        )
        self.log_other[self.first.take(np.flatnonzero(degree == 1))] = -np.inf
        self.cumulative = np.exp(self.log_prob)
        for rank in range(1, degree.max()):
            edges = self.first.take(np.flatnonzero(degree > rank)) + rank
            self.cumulative[edges] += self.cumulative[edges - 1]
        self.cumulative[self.first[2:] - 1] = 1


def _split_words(
    data: bytes, offsets: np.ndarray, joinable_pairs: np.ndarray
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the start offset of each word and the dictionary-encoded words."""
    byte_pairs = np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable_pairs.take(byte_pairs)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return boundaries[:-1], words.dictionary_encode()


def _index_suffixes(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Index distinct suffixes, shortest first. Return each word's node and each node's first byte, tail and length."""
    lengths = pc.binary_length(words).to_numpy()
    word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    word_ends = np.cumsum(lengths)
    nodes = np.zeros(len(words), np.int64)
    active = np.arange(len(words))
    levels, num_nodes = [np.zeros(1, np.int64)], 1
    while len(active):
        codes, level = pd.factorize(
            nodes.take(active) * 256
            + word_bytes.take(word_ends.take(active) - len(levels))
        )
        nodes[active] = codes + num_nodes
        active = active.compress(lengths.take(active) > len(levels))
        num_nodes = num_nodes + len(level)
        levels.append(level)
    tail_nodes, first_bytes = np.divmod(np.concatenate(levels), 256)
    return (
        nodes,
        first_bytes,
        tail_nodes,
        np.repeat(np.arange(len(levels), dtype=np.int32), list(map(len, levels))),
    )


def _match_pieces(
    model: PieceModel, first_bytes: np.ndarray, tail_nodes: np.ndarray
) -> list[tuple]:
    """Traverse the trie from every node and return the sources, targets and ids of matching pieces, longest first."""
    char_lengths = _CHARACTER_BYTES.take(first_bytes)
    matches = []
    has_char_piece = np.arange(len(first_bytes)) == 0
    sources = targets = np.arange(1, len(first_bytes))
    states = np.zeros(len(sources), np.int64)
    while len(sources):
        states = model.arcs.get_indexer(states * 256 + first_bytes.take(targets)) + 1
        targets = tail_nodes.take(targets)
        pieces = model.piece_at.take(states)
        matched = np.flatnonzero(pieces >= 0)
        matched_sources = sources.take(matched)
        matches.append((matched_sources, targets.take(matched), pieces.take(matched)))
        has_char_piece[
            matched_sources.compress(char_lengths.take(matched_sources) == len(matches))
        ] = True
        active = np.flatnonzero((states > 0) & (targets > 0))
        sources = sources.take(active)
        targets = targets.take(active)
        states = states.take(active)

    unknown = np.flatnonzero(~has_char_piece)
    targets = tail_nodes[unknown]
    for byte_index in () if model.has_bytes else (1, 2, 3):
        targets = np.where(
            char_lengths[unknown] > byte_index, tail_nodes[targets], targets
        )
    return [
        *reversed(matches),
        (unknown, targets, model.fallback[first_bytes[unknown]]),
    ]

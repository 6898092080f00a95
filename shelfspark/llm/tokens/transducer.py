"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

The lexicon is the Kleene closure of a trie from characters to pieces. The normalizer's mapping of
space to U+2581 is compiled into the input labels, and an out-of-vocabulary character has a
fallback arc that emits its UTF-8 bytes. Composing an input with the lexicon gives a lattice whose
shortest path is the encoding: weights are summed along a path and minimized across paths.

For a unigram model, an arc's weight is its piece's negative log probability. For a BPE model, the
lattice is also composed with the ``MergeOrder`` automaton, whose missing arcs have infinite weight.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.arrays import (
    KeyIndex,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from shelfspark.llm.tokens.merge_order import MergeOrder
from shelfspark.llm.tokens.piece_model import SPACE_MARK, PieceType, PieceModel

# Unigram penalty for an unknown character, added to the weight of the least likely piece.
UNKNOWN_PENALTY = 10.0


class Lattice(NamedTuple):
    """Arcs between character positions, each of which emits a piece."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class Transducer:
    """A compiled transducer that encodes a batch of inputs as one concatenated sequence."""

    def __init__(self, model: PieceModel):
        vocab = list(enumerate(model.pieces))
        ids = {
            piece.text: id_ for id_, piece in vocab if piece.kind == PieceType.NORMAL
        }
        scores = [piece.score for piece in model.pieces]
        (self._unknown,) = (
            id_ for id_, piece in vocab if piece.kind == PieceType.UNKNOWN
        )
        byte_vocab = {
            piece.text: id_ for id_, piece in vocab if piece.kind == PieceType.BYTE
        }
        self._byte_ids = np.array(
            [byte_vocab[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )

        if model.by_merges:
            self._merge_order = MergeOrder(ids, scores)
            self._weights = np.ones(len(scores))
            ids = {
                text: id_
                for text, id_ in ids.items()
                if self._merge_order.producible[id_]
            }
        else:
            self._merge_order = None
            self._weights = -np.array(scores)
            self._weights[self._unknown] = (
                self._weights[list(ids.values())].max() + UNKNOWN_PENALTY
            )
        self._compile_lexicon(ids)

    def encode(self, inputs: pa.Array) -> pa.ListArray:
        """Return the piece ids on each input's shortest path."""
        data, _ = from_binary_array(inputs)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(pc.utf8_length(inputs).to_numpy())
        path = self._shortest_path(
            self._compose(self._labels.take(code_points), offsets), offsets[-1]
        )

        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_fallback = path.pieces == self._unknown
        byte_starts = byte_offsets[path.starts[is_fallback]]
        id_counts = np.ones(len(is_fallback), int)
        id_counts[is_fallback] = byte_offsets[path.ends[is_fallback]] - byte_starts
        ids = np.repeat(path.pieces.astype(np.int32), id_counts)
        ids[ids == self._unknown] = self._byte_ids[
            data[concat_ranges(byte_starts, id_counts[is_fallback])]
        ]
        return to_list_array(
            ids, lengths_to_offsets(id_counts)[np.searchsorted(path.starts, offsets)]
        )

    def _compile_lexicon(self, ids: dict[str, int]) -> None:
        """Build the trie, numbering states breadth-first so arc ``n`` leads to state ``n + 1``."""
        alphabet = {
            char: label for label, char in enumerate(sorted(set("".join(ids))), start=1)
        }
        self._label_count = len(alphabet) + 1
        self._labels = np.zeros(0x110000, np.int32)
        self._labels[list(map(ord, alphabet))] = list(alphabet.values())
        self._labels[ord(" ")] = self._labels[ord(SPACE_MARK)]

        prefixes = {text[:end] for text in ids for end in range(len(text) + 1)}
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        arcs = (
            (states[prefix[:-1]], alphabet[prefix[-1]]) for prefix in states if prefix
        )
        keys = [state * self._label_count + label for state, label in arcs]
        self._arcs = KeyIndex(np.array(keys))
        self._outputs = np.array([ids.get(prefix, -1) for prefix in states])
        self._from_start = self._arcs.find(np.arange(self._label_count)) + 1

    def _compose(self, labels: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Build the lattice by traversing the trie from every position, within input boundaries."""
        starts = np.arange(len(labels))
        states = self._from_start.take(labels)
        # No arc has label 0, so it acts as a sentinel that stops traversal at input boundaries.
        next_labels = np.append(labels, 0)
        next_labels[offsets] = 0
        char_pieces = self._outputs.take(states)
        arcs = [
            (starts, starts + 1, np.where(char_pieces < 0, self._unknown, char_pieces))
        ]
        length = 1
        while len(active := np.flatnonzero(states > 0)):
            starts = starts.take(active)
            states = states.take(active)
            states = (
                self._arcs.find(
                    states * self._label_count + next_labels[length:].take(starts)
                )
                + 1
            )
            length += 1
            pieces = self._outputs.take(states)
            matches = np.flatnonzero(pieces >= 0)
            match_starts = starts.take(matches)
            arcs.append((match_starts, match_starts + length, pieces.take(matches)))
        return Lattice(*map(np.concatenate, zip(*arcs, strict=True)))

    def _shortest_path(self, lattice: Lattice, length: int) -> Lattice:
        """Find the shortest path by relaxing arcs in topological order, then backtracking.

        A position that no arc spans is a cut point on every path, so the lattice splits into
        independent segments that are searched in a vectorized pass. The merge order allows only
        one path to reach a position, so one backpointer per position is enough.
        """
        out_degree, in_degree = (
            np.bincount(nodes, minlength=length + 1) for nodes in lattice[:2]
        )
        is_cut = np.cumsum(out_degree - in_degree) == out_degree
        segment_starts = np.maximum.accumulate(np.arange(length + 1) * is_cut)
        depths = lattice.ends - segment_starts.take(lattice.starts)
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )

        # Every segment starts from the initial state: zero distance and no previous piece.
        state_at = np.arange(length + 1) * ~is_cut
        distances = np.full(length + 1, np.inf)
        backpointers = np.zeros(length + 1, np.int64)
        distances[0], last_piece = 0, np.full(length + 1, self._unknown)
        for level_start, level_end in pairwise(
            lengths_to_offsets(np.bincount(depths)[1:])
        ):
            arcs = order[level_start:level_end]
            if self._merge_order:
                prev_ids = last_piece.take(state_at.take(lattice.starts.take(arcs)))
                arcs = arcs.compress(
                    self._merge_order.allows(prev_ids, lattice.pieces.take(arcs))
                )
            starts, ends, pieces = (column.take(arcs) for column in lattice)
            path_costs = distances.take(state_at.take(starts)) + self._weights.take(
                pieces
            )
            np.minimum.at(distances, ends, path_costs)
            is_best = path_costs == distances.take(ends)
            backpointers[ends[is_best]], last_piece[ends[is_best]] = (
                starts[is_best],
                pieces[is_best],
            )

        on_path = is_cut.copy()
        frontier = np.flatnonzero(is_cut)
        while len(frontier := backpointers[frontier][~is_cut[backpointers[frontier]]]):
            on_path[frontier] = True
        positions = np.flatnonzero(on_path)
        return Lattice(positions[:-1], positions[1:], last_piece[positions[1:]])

"""SentencePiece vocabulary and the lattice of all possible word segmentations."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from plantlake.llm.words import to_raw_bytes, split_words

SPACE_MARK = "▁"
_NORMALISATION_PROBE = " ﬁ  A\t\n\U000e0041 "


class Vocabulary:
    """Vocabulary of a SentencePiece model that has byte fallback and does not normalise text."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.vocab_size()
        self.model_scores = np.array(
            [processor.get_score(piece) for piece in range(self.size)]
        )
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_piece_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(piece).replace(SPACE_MARK, " "): piece
            for piece in range(self.size)
            if not any(is_special(piece) for is_special in special_piece_checks)
        }
        if (
            processor.decode(processor.encode(_NORMALISATION_PROBE))
            != _NORMALISATION_PROBE
        ):
            raise ValueError(
                "the model must have byte fallback and leave text unnormalised"
            )
        piece_bigrams = [
            first << 8 | second
            for text in self.ids
            for first, second in pairwise(text.encode())
        ]
        self._is_cut = np.arange(1 << 16) & 0xC0 != 0x80
        self._is_cut[piece_bigrams] = False
        self._is_character = np.zeros(self.size, bool)
        self._is_character[
            [piece for text, piece in self.ids.items() if len(text) == 1]
        ] = True
        self._children, self._piece_at = self._trie()

    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a trie over nibbles to keep the transition table small. Node 0 is the dead state and node 1 the root."""
        edges, terminal_nodes = {}, []
        for text in self.ids:
            node = 1
            for byte in text.encode():
                node = edges.setdefault(node * 16 + (byte >> 4), len(edges) + 2)
                node = edges.setdefault(node * 16 + (byte & 15), len(edges) + 2)
            terminal_nodes.append(node)
        children = np.zeros((len(edges) + 2) * 16, np.int32)
        node_to_piece = np.full(len(edges) + 2, -1, np.int32)
        children[list(edges)] = list(edges.values())
        node_to_piece[terminal_nodes] = list(self.ids.values())
        return children, node_to_piece

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix each non-empty text with a space and split it at character boundaries that no piece can span.

        Splits occur before a word's leading space, and also around digits and most punctuation and ideographs.
        """
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        return split_words(
            prefixed,
            lambda data: self._is_cut[data[:-1].astype(np.uint16) << 8 | data[1:]],
        )

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece match within a word, with byte fallback for unknown characters."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        is_char_start = data & 0xC0 != 0x80
        char_index = np.cumsum(is_char_start)
        is_known_char = np.zeros(len(data) + 1, bool)
        start = np.flatnonzero(is_char_start)
        end = start
        node = np.ones(len(start), np.int32)
        matches = []
        while start.size:
            byte, end = data[end], end + 1
            node = self._children[
                self._children[node * 16 + (byte >> 4)] * 16 + (byte & 15)
            ]
            piece = self._piece_at[node]
            hits = np.flatnonzero(piece >= 0)
            matches.append((start[hits], end[hits], piece[hits]))
            is_known_char[char_index[start[hits[self._is_character[piece[hits]]]]]] = (
                True
            )
            active = np.flatnonzero((node > 0) & (end < word_end[start]))
            start = start[active]
            end = end[active]
            node = node[active]
        fallback_positions = np.flatnonzero(~is_known_char[char_index])
        matches.append(
            (
                fallback_positions,
                fallback_positions + 1,
                self.byte_ids[data[fallback_positions]],
            )
        )
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice for a batch of words. Edges are pieces, and nodes are the positions where pieces end.

    Words are split into spans at positions that no piece crosses, and paths through different spans are
    independent. All spans start at one shared node, ``ORIGIN``. The other nodes are numbered in order of
    distance from it, so each step of a pass advances all spans by one byte.
    """

    ORIGIN = -1

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, self.word_offsets = to_raw_bytes(words)
        start, end, piece = vocabulary.occurrences(data, self.word_offsets)
        n_positions = len(data) + 1
        is_boundary = (
            np.cumsum(
                np.bincount(start + 1, minlength=n_positions)
                - np.bincount(end, minlength=n_positions)
            )
            == 0
        )
        depth = (
            end
            - np.maximum.accumulate(np.where(is_boundary, np.arange(n_positions), 0))[
                start
            ]
        )
        order = np.lexsort(
            (end, depth.astype(np.min_scalar_type(depth.max(initial=0))))
        )
        start = start[order]
        end = end[order]
        depth = depth[order]
        self.piece = piece[order]

        is_first_edge = np.diff(end, prepend=-1) != 0
        self.first_edge = np.flatnonzero(is_first_edge)
        self.place = end[self.first_edge]
        position_to_node = np.full(n_positions, self.ORIGIN)
        position_to_node[self.place] = np.arange(len(self.place))
        self.source = np.where(is_boundary[start], self.ORIGIN, position_to_node[start])
        self.target = np.cumsum(is_first_edge) - 1
        self.span_ends = position_to_node[np.flatnonzero(is_boundary)[1:]]
        self._levels = np.append(
            np.flatnonzero(np.diff(depth[self.first_edge], prepend=0)), len(self.place)
        )

    def _steps(self, direction: int = 1) -> Iterator[tuple[slice, slice]]:
        """Iterate over slices of the nodes at each distance from the origin and of their incoming edges."""
        levels = self._levels, np.append(self.first_edge, len(self.piece))[self._levels]
        return zip(
            *(
                map(slice, bounds[:-1][::direction], bounds[1:][::direction])
                for bounds in levels
            )
        )

    def forward(
        self, weights: np.ndarray, combine: np.ufunc, by_piece: bool = False
    ) -> np.ndarray:
        """Compute each node's score by combining the weights of all paths from the origin.

        Use ``np.maximum`` for Viterbi scores and ``np.logaddexp`` for the forward algorithm. ``weights`` has one
        entry per edge, or per piece if ``by_piece`` is set. If it is 2-D, all columns are scored in a single pass.
        """
        scores = np.zeros((len(self.place) + 1, *weights.shape[1:]), weights.dtype)
        for nodes, edges in self._steps():
            incoming_scores = scores.take(self.source[edges], 0)
            incoming_scores += (
                weights.take(self.piece[edges], 0) if by_piece else weights[edges]
            )
            scores[nodes] = combine.reduceat(
                incoming_scores, self.first_edge[nodes] - edges.start
            )
        return scores

    def expected_use(
        self, weights: np.ndarray, forward_scores: np.ndarray, span_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each edge in a backward pass, weighting each span by ``span_counts``."""
        edge_counts = np.exp(
            forward_scores[self.source] + weights - forward_scores[self.target]
        )
        node_counts = np.zeros(len(forward_scores))
        node_counts[self.span_ends] = span_counts
        for _, edges in self._steps(-1):
            edge_counts[edges] *= node_counts[self.target[edges]]
            np.add.at(node_counts, self.source[edges], edge_counts[edges])
        return edge_counts

    def by_word(self, nodes: np.ndarray) -> np.ndarray:
        """Return the start offset of each word in ``nodes``, which must be sorted by text position."""
        return np.searchsorted(self.place[nodes], self.word_offsets, side="right")

"""Count WordPiece tokens in linear time without materializing them.

Greedy longest-match-first tokenization backtracks whenever a long match fails. Here the vocabulary is a trie
in which each node stores a failure link and the number of completed pieces popped when following it,
so no character is read twice (Song et al., "Fast WordPiece tokenization", 2021).
"""

import string
from collections import deque
from collections.abc import Iterable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantlake.llm.lattice import Vocabulary
from plantlake.llm.tasks import annotate
from plantlake.llm.words import WordCache, build_byte_mask, reduce_segments, split_words

CONTINUATION_PREFIX = "##"

_IS_SPACE = build_byte_mask(string.whitespace.encode())
_IS_PUNCTUATION = build_byte_mask(string.punctuation.encode())
_COUNTS_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_tokens": pa.int64(), "n_unknown": pa.int64()}
)


class LongestMatchAutomaton:
    """Counts the pieces that greedy longest-match tokenization produces for a word."""

    _WORD_START, _INSIDE_WORD = 0, 1

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        # Traverse breadth-first: a failure link points to a shallower node, whose own link is already computed.
        queue = deque([self._WORD_START, self._INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (self._INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._link(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _insert(self, piece: str) -> int:
        node = (
            self._INSIDE_WORD
            if piece.startswith(CONTINUATION_PREFIX)
            else self._WORD_START
        )
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link(self, parent: int, character: str) -> tuple[int | None, int]:
        node = self._failure[parent]
        popped = self._popped[parent]
        while node is not None and character not in self._children[node]:
            node, popped = self._failure[node], popped + self._popped[node]
        return (None, 0) if node is None else (self._children[node][character], popped)

    def count(self, word: str) -> int | None:
        """Return the number of pieces, or None if greedy matching cannot tokenize the word."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, n_pieces = self._WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node is None:
                    return None
            node = children[node][character]
        while node > self._INSIDE_WORD:
            node, n_pieces = failure[node], n_pieces + popped[node]
            if node is None:
                return None
        return n_pieces


def load_word_pieces(model_file: str | Path) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece notation. Single characters may appear anywhere in a word."""
    pieces = Vocabulary(Path(model_file).read_bytes()).ids
    continuations = {piece for piece in pieces if " " not in piece}
    word_initial = {
        piece[1:] for piece in pieces if piece.startswith(" ") and piece.strip(" ")
    }
    word_initial = {
        piece for piece in word_initial if not piece.startswith(CONTINUATION_PREFIX)
    }
    return sorted(
        word_initial
        | {piece for piece in continuations if len(piece) == 1}
        | {CONTINUATION_PREFIX + piece for piece in continuations}
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries, keeping whitespace attached to the following word."""
    is_space = _IS_SPACE[data]
    is_punctuation = _IS_PUNCTUATION[data]
    return is_punctuation[:-1] | (is_space[1:] | is_punctuation[1:]) & ~is_space[:-1]


def _count_pieces(automaton: LongestMatchAutomaton, words: pa.Array) -> pa.Array:
    return pa.array(
        [
            automaton.count(word.strip().decode(errors="replace"))
            for word in words.to_pylist()
        ],
        pa.int32(),
    )


class _TokenCounter:
    def __init__(self, vocabulary: Sequence[str]) -> None:
        self._pieces = WordCache(
            partial(_count_pieces, LongestMatchAutomaton(vocabulary))
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts, _find_word_boundaries)
        cached_counts, indices = self._pieces.lookup(words)
        n_pieces = cached_counts.take(indices).fill_null(-1).to_numpy()
        columns = [
            reduce_segments(counts.astype(np.int64), offsets)
            for counts in (n_pieces != 0, abs(n_pieces), n_pieces < 0)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_COUNTS_TYPE))


def count_tokens(
    df: DataFrame, vocabulary: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each text using a WordPiece vocabulary.

    Continuation pieces start with ``##``. Words are split on ASCII whitespace, each ASCII punctuation mark is
    a separate word, and case is preserved. A word that can't be tokenized counts as one unknown token.
    Words and texts have no length limit. Null and empty texts have counts of 0.
    """
    return annotate(
        df, text_col, partial(_TokenCounter, list(vocabulary)), _COUNTS_TYPE
    )

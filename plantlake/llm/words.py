"""Word splitting and per-word caching, so that repeated words are processed only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantlake.llm.tasks import iter_slices

WORD_CACHE_BYTES = 24 << 20
_NEW_WORD_BYTES = 64 << 10

BoundaryRule = Callable[[np.ndarray], np.ndarray]


def build_byte_mask(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array of the slices between consecutive offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def reduce_segments(
    values: np.ndarray,
    offsets: np.ndarray,
    ufunc: np.ufunc = np.add,
    fill_value: int = 0,
) -> np.ndarray:
    """Reduce the values between consecutive offsets with ``ufunc``. Empty segments yield ``fill_value``."""
    is_non_empty = offsets[:-1] < offsets[1:]
    result = np.full(len(is_non_empty), fill_value, values.dtype)
    result[is_non_empty] = ufunc.reduceat(values, offsets[:-1][is_non_empty])
    return result


def split_words(
    texts: pa.Array, boundary_rule: BoundaryRule
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with the offsets at which each text's words start.

    ``boundary_rule`` returns, for every byte except the first, whether a word starts there. The split is
    lossless: concatenating a text's words restores it, including whitespace.
    """
    data, text_offsets = to_raw_bytes(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = boundary_rule(data)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return from_raw_bytes(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


class WordCache:
    """A size-limited cache of the per-word results of a vectorised function.

    When the cache exceeds its byte limit, the newest entries are evicted, as frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = WORD_CACHE_BYTES
    ) -> None:
        self._compute, self._budget = compute, max_bytes
        self._words = pa.array([b""], pa.binary())
        self._results = compute(self._words)

    def lookup(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the array of cached results and each word's index into it, computing any cache misses."""
        if self._words.nbytes + self._results.nbytes > self._budget:
            num_retained = len(self._words) // 2
            self._words, self._results = (
                self._words[:num_retained],
                self._results[:num_retained],
            )
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if misses.size:
            cache_indices[misses] = len(self._words) + np.arange(misses.size)
            new_words = encoded.dictionary.take(misses)
            results = pa.concat_arrays(
                [
                    self._results,
                    *map(self._compute, iter_slices(new_words, _NEW_WORD_BYTES)),
                ]
            )
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return self._results, cache_indices[encoded.indices.to_numpy()]

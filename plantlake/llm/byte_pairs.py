"""A byte-level BPE model: pre-tokenization into words, merge rules, and the mapping from token ids to bytes."""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from plantlake.llm.words import from_raw_bytes, to_raw_bytes

ID_LIST_TYPE = pa.list_(pa.int32())

# Words up to this length use the vectorized merge, which is quadratic in word length but far faster per step.
_MAX_VECTORIZED_BYTES = 64
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# English contraction suffixes, which form one word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that represent themselves in the vocabulary; all others are mapped to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)


@lru_cache(1 << 16)
def _classify_char(character: bytes) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    text = character.decode(errors="replace")
    samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class, sample in samples.items()
            if len(pre_tokenize(sample + text)) == 1
        ),
        _SPACE,
    )


def _classify_chars(characters: pa.Array, first_bytes: np.ndarray) -> np.ndarray:
    char_classes = np.array(
        [_classify_char(bytes([value])) for value in range(256)], np.uint8
    )[first_bytes]
    non_ascii = np.flatnonzero(first_bytes >= 0x80)
    distinct = characters.take(non_ascii).dictionary_encode()
    char_classes[non_ascii] = np.fromiter(
        map(_classify_char, distinct.dictionary.to_pylist()), np.uint8
    )[distinct.indices.to_numpy()]
    return char_classes


def _find_word_starts(
    first_bytes: np.ndarray, char_classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a word-start mask with an entry per character plus one for the end. No rule crosses ``boundaries``.

    A word is a run of one character class plus an optional leading space. The last character of a whitespace run is
    split off: a space joins the following word, and any other whitespace character becomes its own word.
    """
    starts = boundaries.copy()
    is_whitespace = char_classes == _SPACE
    starts[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        first_bytes[:-1] != ord(" ")
    )
    starts[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~boundaries[1:-1]
    apostrophes = np.flatnonzero(starts[:-1] & (first_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[first_bytes[matches + offset] == letter]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
    return starts


def _pair_keys(ids: np.ndarray) -> np.ndarray:
    return ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "the tokenizer must be plain byte-level BPE, without normalizer, dropout or word marks"
        )


class BytePairModel:
    """A parsed ``tokenizer.json``. ``spellings`` holds the bytes of each token id, followed by an empty entry."""

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        by_rank = np.array(
            [
                (*pair, merge[1])
                for pair, merge in sorted(self._merges.items(), key=itemgetter(1))
            ]
        )
        self._ranked_pairs = pd.Index(_pair_keys(by_rank)[:, 0])
        self._ranked_results = by_rank[:, 2]
        self._special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
        )
        bytes_to_id = {
            token.translate(_CODEPOINT_TO_BYTE).encode("latin-1", "replace"): vocab[
                token
            ]
            for token in vocab
        }
        self._byte_ids = [bytes_to_id[bytes([value])] for value in range(256)]
        id_to_bytes = {
            token_id: token_bytes
            for token_bytes, token_id in (*bytes_to_id.items(), *self._special.items())
        }
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts and the offset of each text's first word. A special token is a single word."""
        data, offsets = to_raw_bytes(texts)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        is_char_start[offsets] = True
        char_offsets = np.flatnonzero(is_char_start).astype(np.int32)
        first_bytes = data[char_offsets[:-1]]
        special_spans = np.searchsorted(
            char_offsets, self._special_spans(data, offsets)
        )
        boundaries = np.zeros(len(char_offsets), bool)
        boundaries[np.searchsorted(char_offsets, offsets.astype(np.int32))] = (
            boundaries[special_spans]
        ) = True
        starts = _find_word_starts(
            first_bytes,
            _classify_chars(from_raw_bytes(data, char_offsets), first_bytes),
            boundaries,
        )
        for start, end in special_spans:
            starts[start + 1 : end] = False
        word_offsets = char_offsets[starts]
        return from_raw_bytes(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_bounds = pairwise(offsets.tolist()) if self._special else ()
        spans = [
            match.span()
            for bounds in text_bounds
            for match in self._special_pattern.finditer(data.data, *bounds)
        ]
        return np.array(spans, np.int32)

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, as a vectorized equivalent of ``merge``.

        Words with the same token count form the rows of a matrix. Each step merges the lowest-rank pair in every row,
        and the rows that had a merge are stacked with the words that were one token shorter.
        """
        data, offsets = to_raw_bytes(words)
        lengths = np.diff(offsets)
        byte_ids = np.array(self._byte_ids, np.int32)
        is_special = pc.is_in(words, pa.array(self._special, pa.binary())).to_numpy(
            zero_copy_only=False
        )
        lengths[is_special | (lengths > _MAX_VECTORIZED_BYTES)] = 0
        word_indices = [np.flatnonzero(lengths == 0)]
        results = [
            pa.array(
                map(self.merge, words.take(word_indices[0]).to_pylist()), ID_LIST_TYPE
            )
        ]
        active_indices = word_indices[0][:0]
        ids = np.empty((0, lengths.max(initial=0)), np.int32)
        for width in range(ids.shape[1], 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            active_indices = np.append(active_indices, new_indices)
            ids = np.vstack(
                [ids, byte_ids[data[offsets[new_indices, None] + np.arange(width)]]]
            )
            is_final, merged_ids = self._merge_best_pairs(ids)
            word_indices.append(active_indices[is_final])
            results.append(
                pa.ListArray.from_arrays(
                    np.arange(is_final.sum() + 1) * width, ids[is_final].ravel()
                )
            )
            active_indices = active_indices[~is_final]
            ids = merged_ids
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(word_indices)))

    def _merge_best_pairs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the rows with no mergeable pair, and the other rows after merging their lowest-rank pair."""
        n_rows, width = ids.shape
        # Unknown pairs get rank -1, which is the maximum value when viewed as unsigned.
        ranks = np.full(ids.shape, -1, np.int32)
        ranks[:, :-1] = self._ranked_pairs.get_indexer(_pair_keys(ids).ravel()).reshape(
            n_rows, width - 1
        )
        positions = ranks.view(np.uint32).argmin(axis=1)
        best_ranks = ranks[np.arange(n_rows), positions]
        ids = ids[best_ranks >= 0]
        positions = positions[best_ranks >= 0]
        ids[np.arange(len(ids)), positions] = self._ranked_results[
            best_ranks[best_ranks >= 0]
        ]
        return best_ranks < 0, ids[np.arange(width) != positions[:, None] + 1].reshape(
            len(ids), width - 1
        )

    def merge(self, word: bytes) -> list[int]:
        """Return a word's token ids in O(n log n), merging the lowest-rank pair first and the leftmost on ties."""
        if word in self._special:
            return [self._special[word]]
        merges = self._merges
        ids = [*map(self._byte_ids.__getitem__, word), None]
        prev_index = list(range(-1, len(word)))
        next_index = list(range(1, len(word) + 2))
        heap = [
            (merges[pair], left)
            for left, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapify(heap)
        while heap:
            merge, left = heappop(heap)
            right = next_index[left]
            if merges.get((ids[left], ids[right])) is merge:
                ids[left], ids[right] = merge[1], None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for pair_left, pair_right in (
                    (prev_index[left], left),
                    (left, next_index[left]),
                ):
                    if candidate := merges.get((ids[pair_left], ids[pair_right])):
                        heappush(heap, (candidate, pair_left))
        return [token_id for token_id in ids if token_id is not None]

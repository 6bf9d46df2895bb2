import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantlake.llm.tasks import iter_slices
from plantlake.llm.words import WordCache, split_words


def test_slices_are_size_bounded_and_preserve_all_values():
    texts = ["abc", None, "", "x" * 50, "de", "fghij", "k"] * 3
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), 8)]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) < 8 for chunk in chunks)
    assert list(iter_slices(pa.array([], pa.string()))) == []


def test_split_words_is_lossless_and_respects_text_boundaries():
    texts = pa.array(["skipped", "a b", "", "c", " d  e", ""])[1:]
    words, offsets = split_words(texts, lambda data: data[1:] == ord(" "))
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == [
        [b"a", b" b"],
        [],
        [b"c"],
        [b" d", b" ", b" e"],
        [],
    ]


def test_cache_computes_each_word_once_and_stays_correct_after_eviction():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return pc.binary_length(words)

    rng = np.random.default_rng(0)
    for capacity, expect_eviction in ((10**6, False), (200, True)):
        computed_words.clear()
        cache = WordCache(compute_lengths, capacity)
        for _ in range(20):
            lengths = rng.integers(0, 40, 30).tolist()
            cached_values, indices = cache.lookup(
                pa.array([b"x" * length for length in lengths])
            )
            assert cached_values.take(indices).to_pylist() == lengths
        assert (len(computed_words) > len(set(computed_words))) == expect_eviction

import pytest

from plantlake.llm.inputs import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from plantlake.llm.lattice import Vocabulary


@pytest.fixture(scope="session")
def piece_model():
    return get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def vocabulary(piece_model):
    return Vocabulary(piece_model.read_bytes())


@pytest.fixture(scope="session")
def all_segmentations(vocabulary):
    """Return a function that enumerates every segmentation of a text into vocabulary pieces by brute force."""

    def enumerate_segmentations(text):
        if not text:
            return [[]]
        prefixes = [
            (length, [vocabulary.ids.get(text[:length])])
            for length in range(1, len(text) + 1)
        ]
        if text[0] not in vocabulary.ids:
            prefixes.append((1, vocabulary.byte_ids[list(text[0].encode())].tolist()))
        return [
            ids + suffix_ids
            for length, ids in prefixes
            if ids != [None]
            for suffix_ids in enumerate_segmentations(text[length:])
        ]

    return enumerate_segmentations

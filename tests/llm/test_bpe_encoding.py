import hashlib
import random
from collections import Counter
from os.path import commonprefix
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plantlake.llm import jobs
from plantlake.llm.bpe_encoding import (
    Lexicon,
    compile_lexicon,
    decode_bpe,
    encode_bpe,
    count_words,
)
from plantlake.llm.byte_pairs import BytePairModel
from plantlake.llm.inputs import BPE_TOKENIZER_FILE, DOCUMENTS, get_tokenizer_path
from plantlake.llm.transducer import Transducer, compile_transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    assert_handles_edge_case_tables,
    apply_to_texts,
    read_table_rows,
)
from tests.support import simulate_executor_loss, values

TOKENIZER_PATH = get_tokenizer_path(BPE_TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))


def encode_with_reference(texts):
    return [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def generate_fuzz_texts(count):
    """Generate random texts that exercise every combination of pre-tokenization rules."""
    rng = random.Random(11)
    fragments = [
        *"  '' \n\tstmdlrev1!é٣²你🙂  \x1c\x85́",
        "ll",
        "re",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
    random_chars = [
        chr(code_point)
        for code_point in rng.sample(range(0x32000), 3000)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        "".join(
            rng.choices(fragments + rng.sample(random_chars, 3), k=rng.randrange(14))
        )
        for _ in range(count)
    ]


def build_transducer(entries, directory):
    (directory / "lexicon").write_bytes(compile_transducer(entries.items()))
    return Transducer(directory / "lexicon")


@pytest.mark.parametrize("size", [0, 1, 40, 300])
def test_transducer_is_minimal_and_translates_only_its_entries(tmp_path, size):
    rng = random.Random(size)
    words = list(
        {
            bytes(rng.choices(b"ab\xff", k=rng.randrange(1, 7)))
            for _ in range(2 * size + 5)
        }
    )
    entries = {
        word: rng.choices([1, 2], k=rng.randrange(1, 3)) for word in words[:size]
    }
    transducer = build_transducer(entries, tmp_path)
    assert transducer.translate(pa.array([*words, b""])).to_pylist() == [
        entries.get(w, []) for w in [*words, b""]
    ]

    def compute_residual(prefix):
        ids_by_suffix = {
            word[len(prefix) :]: ids
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        emitted_count = len(commonprefix(list(ids_by_suffix.values())))
        return frozenset(
            (suffix, tuple(ids[emitted_count:]))
            for suffix, ids in ids_by_suffix.items()
        )

    residuals = {
        compute_residual(word[:length])
        for word in entries
        for length in range(len(word) + 1)
    }
    assert transducer.state_count == len(residuals) + 1


def test_vectorized_merge_matches_per_word_merge():
    model = BytePairModel(TOKENIZER_PATH.read_bytes())
    rng = random.Random(2)
    alphabets = [b"a", b"an", b"=-", b"etaoinsh ", bytes(range(256))]
    words = [
        bytes(rng.choices(rng.choice(alphabets), k=rng.randrange(70)))
        for _ in range(5000)
    ]
    for batch in ([], [b"x"], [*words, b"<|endoftext|>"]):
        assert model.merge_all(pa.array(batch, pa.binary())).to_pylist() == list(
            map(model.merge, batch)
        )


def test_counts_words_across_partitions_and_compiles_most_frequent(frame):
    texts = ["one two two", " two three three's", None, " one's " + "x" * 49] * 2 + [
        "rare"
    ]
    documents = frame("text string", [(text,) for text in texts]).repartition(3)
    expected_counts = {
        b"one": 2,
        b" two": 6,
        b" three": 4,
        b"'s": 4,
        b" one": 2,
        b"rare": 1,
    }
    assert (
        Counter(dict(values(count_words(documents, TOKENIZER_PATH)))) == expected_counts
    )
    transducer = Transducer(
        urlparse(compile_lexicon(documents, TOKENIZER_PATH, max_words=2).path).path
    )
    assert transducer.translate(pa.array(expected_counts)).to_pylist() == [
        [],
        *encode_with_reference([" two", " three"]),
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("max_words", [0, 50, 100_000])
def test_encoding_matches_reference_and_round_trips_for_any_lexicon_size(
    frame, max_words
):
    texts = [
        None,
        "",
        LONG_TEXT,
        "ab" * 50_000,
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(20_000),
    ]

    def round_trip(df):
        lexicon = compile_lexicon(df, TOKENIZER_PATH, max_words=max_words)
        return decode_bpe(encode_bpe(df, TOKENIZER_PATH, lexicon), TOKENIZER_PATH)

    rows = apply_to_texts(frame, round_trip, texts)
    assert not [
        row.text
        for row, ids in zip(rows, encode_with_reference(texts), strict=True)
        if row.ids != ids
    ]
    assert all(row.decoded == (row.text or "") for row in rows)


def test_uses_lexicon_for_known_words_and_rejects_incompatible_tokenizers(
    frame, tmp_path
):
    # Use synthetic IDs that no BPE merge would produce.
    (path := tmp_path / "planted.arrow").write_bytes(
        compile_transducer([(b"hello", [7, 8, 9])])
    )
    df = frame("text string", [("hello world",)])
    digest = hashlib.sha256(TOKENIZER_PATH.read_bytes()).hexdigest()
    assert encode_bpe(df, TOKENIZER_PATH, Lexicon(str(path), digest)).first().ids == [
        7,
        8,
        9,
        *encode_with_reference([" world"])[0],
    ]
    with pytest.raises(ValueError, match="another tokenizer"):
        encode_bpe(df, TOKENIZER_PATH, Lexicon(str(path), "other"))
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairModel(get_tokenizer_path("word_bpe_49k.json").read_bytes())


def test_decoding_arbitrary_ids_matches_reference(frame):
    rng = random.Random(5)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=rng.randrange(9))
        for _ in range(2000)
    ]
    rows = [
        (
            ids,
            np.array(ids, "<u4").tobytes(),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False),
        )
        for ids in id_lists
    ]
    rows += [(None, None, ""), ([64, None, -1], b"\x40\0\0\0\x41", "a")]
    df = frame("listed array<bigint>, packed binary, expected string", rows)
    for column in ("listed", "packed"):
        assert decode_bpe(df, TOKENIZER_PATH, column).filter(
            "decoded <=> expected"
        ).count() == len(rows)


def test_handles_edge_case_tables(frame):
    assert_handles_edge_case_tables(
        frame, lambda df: decode_bpe(encode_bpe(df, TOKENIZER_PATH), TOKENIZER_PATH)
    )
    assert_handles_edge_case_tables(
        frame, lambda df: encode_bpe(df, TOKENIZER_PATH, packed=True, round_trip=True)
    )


def test_job_matches_reference_after_executor_loss(spark, sample_dir):
    def compute_length_and_digests(ids):
        payloads = (
            np.array(ids, "<u4").tobytes(),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    documents = read_table_rows(DOCUMENTS, sample_dir)
    result = jobs.bpe_round_trips(spark, sample_dir)
    simulate_executor_loss(spark)
    encoded_documents = zip(
        documents, encode_with_reference(row["text"] for row in documents)
    )
    assert values(result) == sorted(
        (row["doc_id"], *compute_length_and_digests(ids))
        for row, ids in encoded_documents
    )

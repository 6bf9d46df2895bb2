from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import Split

from plantlake.llm import jobs
from plantlake.llm.inputs import DOCUMENTS
from plantlake.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    load_word_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_tables,
    apply_to_texts,
    read_table_rows,
)
from tests.support import add_input_file

WORDPIECE_STRATEGY = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=5)
)


def reference_token_count(vocabulary, word, prefix=""):
    match_length = max(
        (
            length
            for length in range(1, len(word) + 1)
            if prefix + word[:length] in vocabulary
        ),
        default=0,
    )
    if not match_length:
        return None if word else 0
    remaining_count = reference_token_count(vocabulary, word[match_length:], "##")
    return None if remaining_count is None else remaining_count + 1


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.sets(WORDPIECE_STRATEGY, max_size=25),
    st.lists(st.text("ab", max_size=14), min_size=10, max_size=10),
)
def test_automaton_matches_reference_token_count(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        reference_token_count(vocabulary, word) for word in words
    ]


def test_counts_words_punctuation_unknown_tokens_and_long_texts(frame):
    vocabulary = ["a", "abcdx", "##a", "##b", "##c", "##cdy", "##dz", ","]
    texts = [None, "", " \n", "abcdz", " a,a\tabcz? ", "a" * 300_000, "ab " * 400_000]
    rows = apply_to_texts(
        frame, lambda df: count_tokens(df, vocabulary).drop("text"), texts
    )
    assert [row[1:] for row in rows] == [
        *[(0, 0, 0)] * 3,
        (1, 4, 0),
        (5, 5, 2),
        (1, 300_000, 0),
        (400_000, 800_000, 0),
    ]


def test_job_counts_match_wordpiece_tokenizer(spark, tiny_dir, tmp_path, piece_model):
    texts = [
        row["text"] for row in read_table_rows(DOCUMENTS, tiny_dir)
    ] + EDGE_CASE_TEXTS[:-1]
    token_to_id = {
        piece: token_id
        for token_id, piece in enumerate(["[UNK]", *load_word_pieces(piece_model)])
    }
    tokenizer = Tokenizer(WordPiece(token_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = Split(
        Regex(r"[!-/:-@\[-`{-~]|[^\t-\r -/:-@\[-`{-~]+"), "removed", invert=True
    )
    expected = [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for encoding in map(tokenizer.encode, texts)
    ]
    counts_df = jobs.document_token_counts(
        spark, add_input_file(tmp_path, DOCUMENTS, list(enumerate(texts)))
    )
    assert [row[2:] for row in sorted(counts_df.collect())] == expected


def test_handles_edge_case_tables(frame):
    assert_handles_edge_case_tables(
        frame, lambda df: count_tokens(df, ["Some", "word", "##s"])
    )

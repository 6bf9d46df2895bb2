import pytest
from sentencepiece import SentencePieceProcessor

from plantlake.llm import jobs
from plantlake.llm.inputs import DOCUMENTS
from plantlake.llm.piece_encoding import (
    SCORE_UNIT,
    decode_pieces,
    encode_pieces,
    expand_segmentations,
    piece_scores,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    assert_handles_edge_case_tables,
    apply_to_texts,
    read_table_rows,
)
from tests.support import values


@pytest.mark.parametrize("n_best", [1, 3, 25])
def test_n_best_segmentations_match_brute_force(
    frame, piece_model, vocabulary, all_segmentations, n_best
):
    texts = [
        "a",
        "unbelievable",
        "the the the",
        "to be or not",
        "x  y\n",
        "ñé\U000e0041z",
        "1 2",
        "aaaaaaa",
        "   ",
    ]
    scores = piece_scores(vocabulary)
    rows = apply_to_texts(
        frame,
        lambda df: expand_segmentations(encode_pieces(df, piece_model, n_best)),
        texts,
    )
    for text in texts:
        expected_scores = {
            tuple(ids): scores[ids].sum() * SCORE_UNIT
            for ids in all_segmentations(f" {text}")
        }
        ranked = sorted(
            (row for row in rows if row.text == text), key=lambda row: row["rank"]
        )
        assert [row.score for row in ranked] == sorted(
            expected_scores.values(), reverse=True
        )[:n_best]
        assert all(
            expected_scores[tuple(row.ids)] == row.score
            and row.n_pieces == len(row.ids)
            for row in ranked
        )
        assert len({tuple(row.ids) for row in ranked}) == len(ranked)


def test_segmentations_round_trip_with_decode_pieces_and_sentencepiece(
    frame, piece_model
):
    def round_trip(df):
        return decode_pieces(
            expand_segmentations(encode_pieces(df, piece_model, n_best=2)), piece_model
        )

    processor = SentencePieceProcessor(model_file=str(piece_model))
    rows = apply_to_texts(frame, round_trip, [*EDGE_CASE_TEXTS, LONG_TEXT])
    assert {row.n for row in rows} == set(range(len(EDGE_CASE_TEXTS) + 1))
    assert all(
        row.round_trip and row.decoded == row.text == processor.decode(row.ids)
        for row in rows
    )


def test_tie_breaking_is_independent_of_other_rows_in_batch(frame, piece_model):
    texts = ["the the the the the", "something else entirely", "the the the the the"]
    first, _, duplicate = apply_to_texts(
        frame, lambda df: encode_pieces(df.coalesce(1), piece_model), texts
    )
    (isolated,) = apply_to_texts(
        frame, lambda df: encode_pieces(df, piece_model), texts[:1]
    )
    assert first.segmentations == duplicate.segmentations == isolated.segmentations
    assert len({segmentation.score for segmentation in first.segmentations[1:]}) == 1


def test_null_and_empty_texts_have_one_empty_segmentation(frame, piece_model):
    for row in apply_to_texts(
        frame, lambda df: encode_pieces(df, piece_model), [None, ""]
    ):
        assert (row.ids, row.n_pieces, row.segmentations, row.round_trip) == (
            [],
            0,
            [(0.0, [])],
            True,
        )


def test_decode_tolerates_special_ids_invalid_ids_and_invalid_utf8(
    frame, piece_model, vocabulary
):
    word_id = vocabulary.ids[" word"]
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    id_lists = [
        None,
        [],
        [1, word_id, 2, 0],
        [word_id, None, -5, 10**6, 2**40, word_id],
        [lead_byte_id],
    ]
    decoded_df = decode_pieces(
        frame("n int, ids array<bigint>, decoded int", list(enumerate(id_lists))),
        piece_model,
    )
    assert [text for _, text in values(decoded_df, "n", "decoded")] == [
        "",
        "",
        "word",
        "word word",
        "\ufffd",
    ]


def test_handles_edge_case_tables(frame, piece_model):
    assert_handles_edge_case_tables(frame, lambda df: encode_pieces(df, piece_model))


def test_job_encodes_every_document(spark, tiny_dir, piece_model):
    processor = SentencePieceProcessor(model_file=str(piece_model))
    decoded_texts = {
        row.doc_id: processor.decode(row.ids)
        for row in jobs.piece_segmentations(spark, tiny_dir).collect()
    }
    assert decoded_texts == {
        row["doc_id"]: row["text"] for row in read_table_rows(DOCUMENTS, tiny_dir)
    }

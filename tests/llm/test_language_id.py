import zlib

import numpy as np
import pyarrow as pa
import pytest

from plantlake.llm import jobs, language_id
from plantlake.llm.inputs import DOCUMENTS
from plantlake.llm.language_id import (
    fit_language_model,
    identify_language,
    word_likelihoods,
)
from plantlake.llm.lattice import Lattice
from tests.llm.support import (
    assert_handles_edge_case_tables,
    apply_to_texts,
    read_table_rows,
)
from tests.support import add_input_file, values

# Synthetic test data.
ENGLISH = (
    "the quick brown fox jumps over the lazy dog and then it sleeps in the warm house "
)
GERMAN = "der schnelle braune Fuchs springt über den faulen Hund und schläft dann im warmen Haus "
WORDS = [" unbelievable", " a", "", " x\n\U000e0041é", "   and", " aaaaaa"]


@pytest.fixture(scope="module")
def model(spark, piece_model):
    rows = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (None, "fr"),
        ("123", "fr"),
        (ENGLISH, None),
    ] * 2
    return fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), piece_model
    )


def test_forward_algorithm_sums_over_all_segmentations(vocabulary, all_segmentations):
    weights = np.log(np.random.default_rng(0).dirichlet(np.ones(vocabulary.size), 11))
    actual = word_likelihoods(
        vocabulary, weights, pa.array([word.encode() for word in WORDS])
    )
    for row, column in zip(weights, actual.flatten()):
        expected = [
            np.logaddexp.reduce([row[ids].sum() for ids in all_segmentations(word)])
            for word in WORDS
        ]
        assert column.to_pylist() == pytest.approx(expected, rel=1e-6)


def test_expected_counts_weight_segmentations_by_probability(
    vocabulary, all_segmentations
):
    weights = np.random.default_rng(1).uniform(-3, 0, vocabulary.size)
    expected = np.zeros(vocabulary.size)
    for word in WORDS:
        paths = all_segmentations(word)
        likelihoods = np.exp([weights[ids].sum() for ids in paths])
        for ids, probability in zip(paths, likelihoods / likelihoods.sum()):
            np.add.at(expected, ids, 3 * probability)

    lattice = Lattice(vocabulary, pa.array([word.encode() for word in WORDS]))
    edge_weights = weights[lattice.piece]
    edge_counts = lattice.expected_use(
        edge_weights,
        lattice.forward(edge_weights, np.logaddexp),
        np.full(len(lattice.span_ends), 3),
    )
    np.testing.assert_allclose(
        np.bincount(lattice.piece, edge_counts, vocabulary.size), expected, atol=1e-9
    )


def test_classifies_full_text_and_marks_text_without_letters_undetermined(frame, model):
    texts = [
        "the dog sleeps",
        "der Hund schläft",
        ENGLISH * 3000 + GERMAN * 9000,
        None,
        "",
        " 12 + 3! ",
        "это другой язык",
    ]
    rows = apply_to_texts(frame, lambda df: identify_language(df, model), texts)
    assert model.languages == ("de", "en")
    assert [row.lang_pred for row in rows[:6]] == [
        "en",
        "de",
        "de",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score) for row in rows] == [1, 1, 1, 0, 0, 0, 0]


def test_predictions_and_scores_match_brute_force_sum_over_segmentations(
    frame, model, all_segmentations
):
    uniform = np.full(
        model.log_probabilities.shape[1], -np.log(model.log_probabilities.shape[1])
    )
    priors = [*model.log_priors, model.log_priors.min()]
    for row in apply_to_texts(
        frame,
        lambda df: identify_language(df, model),
        ["in den", "warm", "the Hund", "a é1"],
    ):
        paths = all_segmentations(f" {row.text}")
        log_likelihoods = [
            np.logaddexp.reduce([log_probs[ids].sum() for ids in paths])
            for log_probs in (*model.log_probabilities, uniform)
        ]
        joint = np.add(log_likelihoods, priors)
        assert row.lang_pred == model.languages[joint[:-1].argmax()]
        assert row.score == pytest.approx(
            np.exp(joint[:-1].max() - np.logaddexp.reduce(joint)), rel=1e-4
        )


def test_ties_are_broken_by_language_name(frame, piece_model):
    tied_model = fit_language_model(
        frame("text string, lang string", [(ENGLISH, "b"), (ENGLISH, "a")]), piece_model
    )
    (row,) = apply_to_texts(
        frame, lambda df: identify_language(df, tied_model), [ENGLISH]
    )
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_empty_training_set_predicts_undetermined(frame, piece_model):
    empty_model = fit_language_model(frame("text string, lang string", []), piece_model)
    assert values(
        identify_language(frame("text string", [("word",)]), empty_model)
    ) == [("word", "und", 0.0)]


def test_rejects_too_many_labels_to_broadcast(frame, piece_model, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_model(
            frame("text string, lang string", [("word", label) for label in "abc"]),
            piece_model,
        )


def test_handles_edge_case_tables(frame, model):
    assert_handles_edge_case_tables(frame, lambda df: identify_language(df, model))


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents = read_table_rows(DOCUMENTS, sample_dir)
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    mislabelled = [
        row | {"lang": "wrong"} if row["doc_id"] in true_labels else row
        for row in documents
    ]
    rows = jobs.document_languages(
        spark, add_input_file(tmp_path, DOCUMENTS, mislabelled)
    ).collect()
    assert len(rows) == len(documents) and {
        row.doc_id for row in rows if row.held_out
    } == set(true_labels)
    assert all(0 <= row.score <= 1 and row.lang_pred != "wrong" for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from plantlake.llm.inputs import BENCHMARK, DOCUMENTS
from plantlake.sources.warehouse import Warehouse
from tests.llm.support import read_table_rows
from tests.support import Stopped, add_input_file, values


def test_stages_filter_expected_documents_and_pipeline_resumes_after_failure(
    spark, tiny_dir, tmp_path, output_dir, piece_model, stop_before_publishing
):
    english_text = " ".join(
        dict.fromkeys(
            row["text"]
            for row in read_table_rows(DOCUMENTS, tiny_dir)
            if row["lang"] == "en"
        )
    )
    words = list(dict.fromkeys(filter(str.isalpha, english_text.lower().split())))
    clean_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 1000, 100)
    ]
    # Synthetic test data: duplicates, a leaked benchmark item and a fake credential.
    benchmark_item = " ".join(words[1000:1020])
    credential = "3f9a1c07be5d48e2a6b07c91d2f4e85a6c0b13d7"
    texts = {
        **dict(enumerate(clean_texts[:7])),
        7: f"{clean_texts[7]} " * 2000,
        **{10: None, 11: "", 12: "12 + 34"},
        **{20: clean_texts[0], 21: f"{clean_texts[1]} the end"},
        30: f"{clean_texts[8]} {benchmark_item.upper()}",
        40: f'{clean_texts[9]} token = "{credential}"',
    }
    rows = [
        (doc_id, text, doc_id != 2 and "en" or None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    add_input_file(tmp_path / "input", BENCHMARK, [(1, benchmark_item)])
    input_dir = add_input_file(tmp_path / "input", DOCUMENTS, [*rows, rows[3]])

    stop_before_publishing(3)
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, input_dir, output_dir)
    dedup_files = Warehouse(spark, output_dir).read("near_dedup").inputFiles()
    encoded_rows = corpus_pipeline.run(spark, input_dir, output_dir).collect()

    warehouse, remaining_ids = Warehouse(spark, output_dir), set(texts)
    assert warehouse.read("near_dedup").inputFiles() == dedup_files
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {20, 21}, {30}, set()]
    ):
        remaining_ids -= removed_ids
        assert warehouse.read(name).dtypes == DOCUMENTS.read(spark, input_dir).dtypes
        assert {
            doc_id for (doc_id,) in values(warehouse.read(name), "doc_id")
        } == remaining_ids

    decode = SentencePieceProcessor(model_file=str(piece_model)).decode
    expected_texts = {
        doc_id: texts[doc_id].replace(credential, "[SECRET]")
        for doc_id in sorted(remaining_ids)
    }
    assert sorted(
        (row.doc_id, decode(row.ids), row.lang, row.n_chars) for row in encoded_rows
    ) == [(doc_id, text, "en", len(text)) for doc_id, text in expected_texts.items()]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, frame, tiny_dir, name, stage
):
    conflicting_columns = "score string, lang_pred int, kept int, n_hit string, secrets int, redacted int, ids string"
    rows = [(1, "some plain words", "en")] * 2 + [
        (2, None),
        (3, ""),
        (None, "some plain words"),
    ]
    result = stage(
        spark, frame(f"{DOCUMENTS.schema}, {conflicting_columns}", rows), tiny_dir
    )
    expected_ids = {"language_id": [None, 1, 1], "near_dedup": [None, 1, 2, 3]}.get(
        name, [None, 1, 1, 2, 3]
    )
    assert [doc_id for (doc_id,) in values(result, "doc_id")] == expected_ids
    assert name == "piece_encoding" or tuple(result.columns) == corpus_pipeline.COLUMNS


def test_handles_empty_input_and_picks_up_new_documents_on_rerun(
    spark, tmp_path, output_dir
):
    add_input_file(tmp_path, BENCHMARK, [])
    assert (
        corpus_pipeline.run(
            spark, add_input_file(tmp_path, DOCUMENTS, []), output_dir
        ).collect()
        == []
    )
    input_dir = add_input_file(tmp_path, DOCUMENTS, [(1, "some plain words", "en")])
    assert values(corpus_pipeline.run(spark, input_dir, output_dir), "doc_id") == [(1,)]

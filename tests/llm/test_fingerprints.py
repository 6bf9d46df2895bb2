import hashlib
import struct

import numpy as np
import pytest
from pyspark.sql.functions import avg
from xxhash import xxh64_intdigest

from plantlake.llm import jobs
from plantlake.llm.fingerprints import (
    NUM_LANES,
    aggregate_fingerprints,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    fingerprint_similarity,
    with_fingerprints,
)
from plantlake.llm.inputs import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    assert_handles_edge_case_tables,
    assert_uses_native_expressions,
    generate_random_words,
)
from tests.llm.support import apply_to_texts, read_table_rows
from tests.support import values

SPARK_HASH_SEED = 42


def reference_fingerprint(text):
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    seeds = [
        xxh64_intdigest(struct.pack("<i", lane), SPARK_HASH_SEED)
        for lane in range(NUM_LANES)
    ]
    vectors = np.array(
        [[xxh64_intdigest(digest, seed) for digest in digests] for seed in seeds],
        np.uint64,
    )
    return "".join(
        f"{lane % 2**32:08X}"
        for lane in (vectors.view(np.int64) >> 52).sum(axis=1).tolist()
    )


def reference_similarity(left, right):
    left_vec, right_vec = (
        np.frombuffer(bytes.fromhex(hex_digits), ">i4").astype(float)
        for hex_digits in (left, right)
    )
    return (
        1.0
        if left == right
        else max(
            0.0,
            float(
                left_vec
                @ right_vec
                / (np.linalg.norm(left_vec) * np.linalg.norm(right_vec) or 1)
            ),
        )
    )


def test_similarity_is_cosine_of_signed_lanes(frame):
    fingerprints = [
        reference_fingerprint("\n".join(generate_random_words(count, "lines")))
        for count in (0, 1, 3, 40)
    ] + [reference_fingerprint("other")]
    pairs = frame(
        "one string, other string",
        [(left, right) for left in fingerprints for right in fingerprints],
    )
    for left, right, similarity in pairs.withColumn(
        "found", fingerprint_similarity("one", "other")
    ).collect():
        assert similarity == pytest.approx(reference_similarity(left, right))


def test_fingerprint_is_sum_of_paragraph_vectors(spark, frame, tiny_dir):
    rows = apply_to_texts(
        frame, with_fingerprints, [None, "", "\n\n", *EDGE_CASE_TEXTS]
    )
    assert [row.fingerprint for row in rows] == [
        reference_fingerprint(row.text) for row in rows
    ]
    assert {row.fingerprint for row in rows[:3]} == {"0" * 8 * NUM_LANES}
    result = jobs.document_fingerprints(spark, tiny_dir)
    assert dict(result.collect()) == {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(DOCUMENTS, tiny_dir)
    }
    assert_uses_native_expressions(result)


def test_fingerprint_ignores_paragraph_order_but_detects_duplicates_and_edits(frame):
    texts = [
        "a\nb\nc",
        "c\n\na\nb\n",
        "a\nb\nc\nc",
        "a\nb\nC",
        "a b\nc",
        LONG_TEXT,
        f"{LONG_TEXT}!",
    ]
    fingerprints = [
        row.fingerprint for row in apply_to_texts(frame, with_fingerprints, texts)
    ]
    assert (
        fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == len(texts) - 1
    )


def test_insertions_and_deletions_update_fingerprint_incrementally(frame):
    edits = frame(
        "known string, added string, removed string",
        [(reference_fingerprint("a\nb\nc"), "d\na", "b"), (None, "x", None)],
    )
    updated_fingerprint = delete_paragraphs(
        insert_paragraphs("known", "added"), "removed"
    )
    assert dict(edits.select("added", updated_fingerprint).collect()) == {
        "d\na": reference_fingerprint("a\na\nc\nd"),
        "x": reference_fingerprint("x"),
    }


def test_corpora_with_same_paragraphs_have_same_fingerprint(frame):
    rows = [
        ("one", "a\nb"),
        ("one", "c"),
        ("other", "c\na"),
        ("other", "b"),
        ("other", None),
        (None, "a"),
        (None, "a"),
    ]
    documents = with_fingerprints(frame("lane string, text string", rows))
    corpus_fingerprint = reference_fingerprint("a\nb\nc")
    assert values(aggregate_fingerprints(documents, "lane")) == [
        (None, reference_fingerprint("a\na")),
        ("one", corpus_fingerprint),
        ("other", corpus_fingerprint),
    ]
    assert values(aggregate_fingerprints(documents.filter("lane = 'one'"))) == [
        (corpus_fingerprint,)
    ]


def test_similarity_estimates_fraction_of_shared_paragraphs(frame):
    pairs = [(1.0, "same", "same"), (1.0, None, ""), (0.0, "", "other")]
    for shared_count in (10, 20, 30):
        for seed in range(30):
            lines = generate_random_words(80 - shared_count, (shared_count, seed))
            pairs.append(
                (shared_count / 40, "\n".join(lines[:40]), "\n".join(lines[-40:]))
            )
    similarity = fingerprint_similarity(fingerprint("one"), fingerprint("other"))
    mean_similarities = (
        frame("share double, one string, other string", pairs)
        .groupBy("share")
        .agg(avg(similarity))
    )
    assert values(mean_similarities) == [
        (0, 0),
        *(
            (fraction, pytest.approx(fraction, abs=0.06))
            for fraction in (0.25, 0.5, 0.75)
        ),
        (1, 1),
    ]


def test_handles_edge_case_tables(frame):
    assert_handles_edge_case_tables(frame, with_fingerprints)

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from plantlake.llm import jobs
from plantlake.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from plantlake.llm.shingles import (
    TensoredBanding,
    difference_lower_bound,
    cluster_by_jaccard,
    can_meet_threshold,
    shingle_set,
    compute_parity_sketch,
    tokenize_words,
)
from tests.llm.support import assert_equals_sql, generate_random_words
from tests.support import simulate_executor_loss, count_generator_and_join_rows, values

TEXT_SCHEMA = "doc_id bigint, text string"


def brute_force_near_duplicates(texts, threshold=Fraction(3, 4)):
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each text using all-pairs Jaccard similarity."""
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())
        for text in texts
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if labels[left_id] != labels[right_id] and len(left & right) >= threshold * len(
            left | right
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicate_texts():
    """Return edited copies on both sides of the threshold, a chain of overlapping texts and texts sharing a passage."""
    rng = random.Random(3)
    base = generate_random_words(150, "base")
    passage = generate_random_words(60, "passage")
    chain_words = generate_random_words(500, "ribbon")
    edited = [
        [rng.choice("xyz") if rng.random() < 0.03 else word for word in base]
        for _ in range(120)
    ]
    with_passage = [
        passage + generate_random_words(rng.randrange(6, 45), seed)
        for seed in range(100)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 400, 12)]
    texts = [
        " ".join(words)
        for words in edited
        + with_passage
        + with_passage[:30]
        + chain
        + [edited[0]] * 60
    ]
    return rng.sample(texts, len(texts))


def test_half_key_pair_collision_rate_matches_predicted_probability():
    banding = TensoredBanding(halves_per_collection=5, collections=1)
    rng = np.random.default_rng(0)
    assert TensoredBanding().miss_probability(0.75) < 5e-8

    def sample_collision():
        shingles = rng.integers(0, 2**64, 200, np.uint64)
        key_matches = banding.half_keys(shingles[:150]) == banding.half_keys(
            shingles[50:]
        )
        return any(left and right for left, right in combinations(key_matches, 2))

    assert 1 - np.mean([sample_collision() for _ in range(3000)]) == pytest.approx(
        banding.miss_probability(0.5), abs=0.03
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 5)])
def test_clusters_within_block_match_brute_force(threshold):
    texts = generate_near_duplicate_texts()
    shingle_sets = [shingle_set(tokenize_words(text.encode()), 5) for text in texts]
    clusters = cluster_by_jaccard(
        np.arange(len(shingle_sets)),
        np.concatenate(shingle_sets),
        np.array(list(map(len, shingle_sets))),
        threshold,
    )
    assert clusters.tolist() == [
        row[2] for row in brute_force_near_duplicates(texts, threshold)
    ]


def test_parity_sketches_prune_most_dissimilar_pairs_without_false_negatives():
    shingle_sets = [
        shingle_set(tokenize_words(text.encode()), 5)
        for text in generate_near_duplicate_texts()
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    sketches = np.array(
        [np.frombuffer(compute_parity_sketch(s), np.uint64) for s in shingle_sets]
    )
    lower_bounds = np.array(
        [
            difference_lower_bound(*size_and_sketch, sizes, sketches)
            for size_and_sketch in zip(sizes, sketches)
        ]
    )
    is_candidate = can_meet_threshold(
        lower_bounds, sizes[:, None] + sizes, Fraction(3, 4)
    )
    python_sets = [set(shingles.tolist()) for shingles in shingle_sets]
    is_similar = np.array(
        [
            [4 * len(left & right) >= 3 * len(left | right) for right in python_sets]
            for left in python_sets
        ]
    )
    assert is_candidate[is_similar].all() and is_candidate[~is_similar].mean() < 0.02


@pytest.mark.parametrize(
    "circle_documents", [10_000, 12], ids=["ordinary circles", "crowded circles"]
)
def test_components_spanning_many_blocks_match_brute_force_without_broadcast(
    frame, as_if_huge, circle_documents
):
    texts = generate_near_duplicate_texts()
    documents_df = frame(TEXT_SCHEMA, list(enumerate(texts)))
    components_df = near_duplicate_components(
        documents_df, block_shingles=600, circle_documents=circle_documents
    )
    assert values(components_df) == brute_force_near_duplicates(texts)


@pytest.mark.parametrize(
    "circle_documents", [10_000, 12], ids=["ordinary circles", "crowded circles"]
)
def test_intermediate_rows_scale_linearly_with_documents_sharing_a_passage(
    spark, frame, monkeypatch, circle_documents
):
    dataframe_class = type(spark.range(0))
    row_counts = []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        row_counts[-1] += count_generator_and_join_rows(df)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_and_count)
    for count in (400, 2000):
        row_counts.append(0)
        words = [
            generate_random_words(40, f"passage {n % 2}")
            + generate_random_words(20 + n % 30, n)
            for n in range(count)
        ]
        documents_df = frame(TEXT_SCHEMA, enumerate(map(" ".join, words)))
        assert (
            near_duplicate_components(documents_df, circle_documents=circle_documents)
            .filter("kept")
            .count()
            == count
        )
    assert row_counts[1] < 6 * row_counts[0]


def test_threshold_boundaries_and_edge_case_rows(frame):
    words = generate_random_words(104, "edge")
    long_words = generate_random_words(150_000, "long")
    rows = [
        *[(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))],
        *[(4, None), (5, ""), (6, " \n")],
        *[
            (7, "Two\tWORDS"),
            (8, " two words"),
            (9, "two words more"),
            (10, "É"),
            (11, "é"),
        ],
        *[
            (12, " ".join(long_words)),
            (13, " ".join(long_words[1000:])),
            (14, " ".join(long_words[:100_000])),
        ],
        *[
            (15, "repeated row"),
            (15, "repeated row"),
            (None, "repeated row"),
            (16, "repeated row"),
            (16, "é"),
        ],
    ]
    assert values(
        near_duplicate_components(
            frame(f"{TEXT_SCHEMA}, kept string, size int, component_id int", rows)
        )
    ) == [
        (None, 1, None, True),
        *[(1, 100, 1, True), (2, 75, 1, False), (3, 74, 3, True)],
        *[
            (4, 0, 4, True),
            (5, 0, 5, True),
            (6, 0, 6, True),
            (7, 1, 7, True),
            (8, 1, 7, False),
            (9, 1, 9, True),
        ],
        *[(10, 1, 10, True), (11, 1, 11, True)],
        *[(12, 149_996, 12, True), (13, 148_996, 12, False), (14, 99_996, 14, True)],
        *[(15, 1, 11, False)] * 2,
        *[(16, 1, 11, False)] * 2,
    ]


def test_deduplication_keeps_one_full_row_per_component(frame):
    rows = [
        ("a", 2, "same text"),
        ("b", 1, "same text"),
        ("b", 1, "same text"),
        (None, 3, None),
        ("c", None, "same text"),
    ]
    deduplicated_df = drop_near_duplicates(
        frame("repeats string, id bigint, body string", rows), doc_id="id", text="body"
    )
    assert values(deduplicated_df) == [
        (None, 3, None),
        ("b", 1, "same text"),
        ("c", None, "same text"),
    ]


def test_empty_input_returns_no_rows(frame):
    assert drop_near_duplicates(frame(TEXT_SCHEMA, [])).collect() == []


def test_job_matches_reference_sql_after_executor_loss(spark, sample_dir):
    groups_df = jobs.near_duplicate_groups(spark, sample_dir)
    groups_df.toArrow()
    simulate_executor_loss(spark)
    assert_equals_sql(groups_df, "near_duplicate_groups", sample_dir)

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from plantlake.llm import jobs, row_blocks
from plantlake.llm.inputs import EMBEDDINGS
from plantlake.llm.row_blocks import RowBlocks
from plantlake.llm.whitening import fit_whitening, covariance_identity_error, whiten
from tests.llm.support import read_table_rows
from tests.support import simulate_executor_loss, values

EMBEDDING_SCHEMA = "n int, embedding array<double>"


def reference_svd_whitening(vectors, components=None):
    """Return the whitened vectors and each component's explained variance ratio, computed with SVD."""
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    return (
        left_vectors[:, :components] * np.sqrt(len(vectors)),
        (singular_values**2 / np.sum(singular_values**2))[:components],
    )


def assert_same_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign(np.sum(actual * expected, axis=0)), expected, atol=1e-6
    )


def collect_whitened_vectors(df, key="n"):
    return [whitened for _, whitened in values(df, key, "whitened")]


def random_correlated_vectors(count, dim):
    rng = np.random.default_rng(13)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_vectors_with_large_mean_match_svd_reference_for_any_block_size(
    frame, block_bytes
):
    vectors = random_correlated_vectors(500, 6) + 1e7
    vectors[::3] = vectors[0]
    blocks = RowBlocks.of(
        frame(EMBEDDING_SCHEMA, enumerate(vectors.tolist())).repartition(5),
        "embedding",
        None,
        block_bytes,
    )
    model, (expected, explained) = fit_whitening(blocks, 4), reference_svd_whitening(
        vectors, 4
    )
    whitened = model.apply(blocks)
    assert_same_up_to_signs(
        np.array(collect_whitened_vectors(whitened.to_rows("whitened"))), expected
    )
    np.testing.assert_allclose(model.explained, explained)
    assert (
        covariance_identity_error(whitened) < 1e-9
        and covariance_identity_error(blocks) > 1
    )


def test_parallelism_of_both_matrix_products_scales_with_block_count(
    frame, monkeypatch
):
    original_multiply = row_blocks._product_blocks
    products = []

    def multiply_spy(left, right, splits):
        products.append((original_multiply(left, right, splits), splits))
        return products[-1][0]

    monkeypatch.setattr(row_blocks, "_product_blocks", multiply_spy)
    whiten(
        frame(
            EMBEDDING_SCHEMA, enumerate(random_correlated_vectors(144, 2).tolist())
        ).repartition(9),
        block_bytes=16,
    )
    assert [
        product.rdd.getNumPartitions() * splits for product, splits in products
    ] == [18, 18]


def test_each_task_sums_at_most_sqrt_n_partial_scatter_matrices(frame, monkeypatch):
    original_multiply = row_blocks._product_blocks
    partition_and_split_counts = []
    vectors = random_correlated_vectors(320, 5)

    def multiply_spy(left, right, splits):
        product = original_multiply(left, right, splits)
        partition_and_split_counts.append(
            (len(set(product.select(spark_partition_id()).collect())), splits)
        )
        return product

    monkeypatch.setattr(row_blocks, "_product_blocks", multiply_spy)
    blocks = RowBlocks.of(
        frame(EMBEDDING_SCHEMA, enumerate(vectors.tolist())).repartition(16),
        "embedding",
    )
    np.testing.assert_allclose(blocks.covariance(), np.cov(vectors.T, bias=True))
    assert partition_and_split_counts == [(4, 4)]


def test_fitted_model_whitens_unseen_rows(frame):
    train_vectors, test_vectors = np.split(random_correlated_vectors(60, 3), [50])
    model = fit_whitening(
        RowBlocks.of(
            frame(EMBEDDING_SCHEMA, enumerate(train_vectors.tolist())), "embedding"
        )
    )
    result = collect_whitened_vectors(
        whiten(frame(EMBEDDING_SCHEMA, enumerate(test_vectors.tolist())), model=model)
    )
    centered = test_vectors - train_vectors.mean(axis=0)
    squared_mahalanobis = np.sum(
        centered @ np.linalg.inv(np.cov(train_vectors.T, bias=True)) * centered, axis=1
    )
    np.testing.assert_allclose(np.square(result).sum(axis=1), squared_mahalanobis)


def test_invalid_vectors_return_null_and_other_columns_pass_through(frame):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, -np.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors = [[1.0, 5.0], [1.0, 5.0], [3.0, 5.0], [3.0, 5.0], *invalid_vectors]
    extra_columns = (
        "WHITENED string, vector string, `a.b` map<string,int>, count int, rows int"
    )
    df = frame(
        f"{EMBEDDING_SCHEMA}, {extra_columns}",
        [(n, vector, "old", "kept", [("k", n)]) for n, vector in enumerate(vectors)],
    )
    result = whiten(df.repartition(6))
    assert result.columns == [
        "n",
        "embedding",
        "vector",
        "a.b",
        "count",
        "rows",
        "whitened",
    ]
    assert collect_whitened_vectors(result) == [[-1.0, 0.0]] * 2 + [[1.0, 0.0]] * 2 + [
        None
    ] * len(invalid_vectors)
    assert all(
        row[2:6] == ("kept", {"k": row.n}, None, None) for row in result.collect()
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None], [None]), ([[0.1, 0.7]] * 3, [[0.0, 0.0]] * 3)],
    ids=str,
)
def test_handles_empty_and_zero_variance_tables(frame, vectors, expected):
    assert (
        collect_whitened_vectors(
            whiten(frame(EMBEDDING_SCHEMA, enumerate(vectors)), components=8)
        )
        == expected
    )


def test_tied_variances_give_identity_covariance(frame):
    result = np.array(
        collect_whitened_vectors(
            whiten(
                frame(
                    EMBEDDING_SCHEMA,
                    enumerate([*np.eye(3).tolist(), *(-np.eye(3)).tolist()]),
                )
            )
        )
    )
    np.testing.assert_allclose(np.cov(result.T, bias=True), np.eye(3), atol=1e-12)


def test_job_matches_svd_reference_after_executor_loss(spark, sample_dir):
    result = jobs.whitened_embeddings(spark, sample_dir, 8)
    simulate_executor_loss(spark)
    input_rows = sorted(
        read_table_rows(EMBEDDINGS, sample_dir), key=lambda row: row["vec_id"]
    )
    expected, _ = reference_svd_whitening(
        np.array([row["embedding"] for row in input_rows]), 8
    )
    assert_same_up_to_signs(
        np.array(collect_whitened_vectors(result, "vec_id")), expected
    )

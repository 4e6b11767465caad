import math

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.embeddings import PStableLSH, link_embeddings
from tests.llm.prose import (
    create_dataframe,
    label_connected_components,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    """Generate a random unit vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - np.vecdot(noise, vectors)[:, None] * vectors
    )


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((1000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_cosine(rng, base_vectors[:500], 0.9000001),
            generate_vectors_at_cosine(rng, base_vectors[500:], 0.8999999),
        ]
    )
    link_counts = (
        link_embeddings(create_dataframe(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)))
        .toPandas()
        .sort_values("vec_id")
        .n_links
    )
    assert link_counts.iloc[:500].mean() >= 0.97
    assert link_counts.iloc[500:1000].sum() == link_counts.iloc[1500:].sum() == 0


@pytest.mark.parametrize("block_load", [16, 1024])
def test_links_match_all_pairs_comparison(spark, block_load):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((60, 16)))
    dense_cluster = generate_vectors_at_cosine(
        rng, base_vectors[[0] * 150], rng.uniform(0.93, 1, (150, 1))
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                dense_cluster[[0] * 30],
                3 * generate_vectors_at_cosine(rng, base_vectors[:20], 0.95),
            ]
        )
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    cluster_ids = label_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result = link_embeddings(
        create_dataframe(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)),
        recall=1 - 1e-9,
        block_load=block_load,
    )
    assert_same_rows(
        result,
        [
            (n, int(adjacency[n].sum()) - 1, cluster_ids[n], cluster_ids[n] == n)
            for n in cluster_ids
        ],
    )


@pytest.mark.usefixtures("spread_out")
def test_handles_edge_cases_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (22, [1e-300, 0.0]),
        (23, [1.0, -0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (24, [1.0, 0.0, 0.0]),
        (25, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    expected = [(n, 0, n, True) for n in (*range(12), 24, 25, None)] + [
        (n, 3, 20, n == 20) for n in range(20, 24)
    ]
    assert_same_rows(
        link_embeddings(
            with_conflicting_columns(create_dataframe(spark, EMBEDDINGS_SCHEMA, rows))
        ),
        expected,
    )


def test_empty_input(spark):
    assert link_embeddings(create_dataframe(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()


def test_lsh_tuned_for_a_billion_vectors_preserves_recall():
    rng = np.random.default_rng(3)
    lsh = PStableLSH.tuned(10**9, 0.9, 0.99)
    base_vectors = l2_normalize(rng.standard_normal((400, 64)))
    base_buckets, similar_buckets, orthogonal_buckets = (
        np.array(
            lsh.buckets(
                pa.array(list(generate_vectors_at_cosine(rng, base_vectors, cosine)))
            ).to_pylist()
        )
        for cosine in (1, 0.9, 0)
    )
    assert (base_buckets == similar_buckets).any(axis=1).mean() >= 0.97 and not (
        base_buckets == orthogonal_buckets
    ).any()

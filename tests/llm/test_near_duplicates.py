from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.arrays import RaggedArray
from starloom.llm.bag_minhash import (
    ShingleBags,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from starloom.llm.id_sets import IdSet
from starloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from starloom.llm.tiles import compare_in_tiles
from starloom.sources.scratch import ScratchSpace
from tests.llm.prose import (
    documents,
    apply_random_edits,
    create_dataframe,
    generate_sentence,
    similarity,
    label_connected_components,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, tuples


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1, 0], [1, 1, 1, 1]),
        ([3], [7]),
        ([1000, 1], [777, 5]),
        ([5, 2, 9, 1] * 50, [6, 2, 3, 0] * 50),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    weights = np.array([one, other])
    num_hashes = 20_000
    doc_indices, shingles = np.nonzero(weights)
    bags = ShingleBags(
        RaggedArray(
            shingles.astype(np.uint64), np.searchsorted(doc_indices, [0, 1, 2])
        ),
        weights[doc_indices, shingles],
    )
    exact_jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.equal(*compute_signatures(bags, num_hashes)).mean() == pytest.approx(
        exact_jaccard, abs=2 / num_hashes**0.5
    )


def test_lsh_buckets_are_independent_of_other_texts_in_batch():
    rng = Random(1)
    texts = [
        "",
        "one",
        "la " * 300,
        generate_sentence(rng, 2000),
        "...",
        generate_sentence(rng, 7) * 3,
    ]
    unbatched_buckets = [
        NearDuplicateConfig().buckets(pa.array([text]))[0].as_py() for text in texts
    ]
    assert (
        NearDuplicateConfig().buckets(pa.array(texts)).to_pylist() == unbatched_buckets
    )


def test_similarity_matrix_is_exact():
    rng = Random(2)
    base_text = generate_sentence(rng, 3000)
    texts = [
        base_text,
        f"{base_text} {base_text}",
        "la " * 20,
        "la " * 30,
        "a b",
        *(apply_random_edits(rng, base_text, n) for n in (1, 30, 300)),
    ]
    units = NearDuplicateConfig().bags(pa.array(texts)).units()
    expected = [[similarity(left, right) for right in texts[2:]] for left in texts]
    assert (
        pairwise_weighted_jaccard(units, units.take(np.arange(2, len(texts)))).tolist()
        == expected
    )


def test_id_set_filters_by_exact_membership(spark):
    member_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    non_member_ids = [None, -64, -2, 1, 62, 127, 2**63 - 2]
    id_set = IdSet(
        documents(spark, zip([None, *member_ids, *member_ids])).select("doc_id"),
        ScratchSpace(spark),
    )
    ids_df = documents(spark, zip(member_ids + non_member_ids)).select("doc_id")
    assert_same_rows(id_set.select(ids_df, "doc_id"), zip(member_ids))
    assert_same_rows(id_set.reject(ids_df, "doc_id"), zip(non_member_ids))


def test_tiles_emit_each_candidate_pair_once_and_have_bounded_size(spark):
    def list_pairs(tile):
        left, right = (
            tile.rows["node"].to_numpy()[indices] for indices in tile.pairs(True)
        )
        sizes = np.full(len(left), len(tile.rows))
        return pa.record_batch(
            {"a": np.minimum(left, right), "b": np.maximum(left, right), "size": sizes}
        )

    rows = [(1, node, 0 if node < 300 else node // 2, 1) for node in range(330)] + [
        (2, 1, 0, 1),
        (2, 329, 164, 1),
    ]
    members_df = create_dataframe(
        spark,
        pa.schema(dict.fromkeys(("bucket", "node", "label", "load"), "int64")),
        rows,
    )
    nodes_df = spark.range(330).toDF("node")
    actual = tuples(
        compare_in_tiles(
            members_df, nodes_df, list_pairs, "a long, b long, size long", block_load=10
        )
    )
    expected = [
        (a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0] and a[2] != b[2]
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert max(size for *_, size in actual) < 40


@pytest.mark.parametrize("block_load", [8, 1024])
def test_clusters_match_all_pairs_comparison(spark, block_load):
    rng = Random(3)
    base_text = generate_sentence(rng, 150)
    shared_prefix = generate_sentence(rng, 80)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 7)) for _ in range(60)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:30]] + texts[:1] * 40
    texts += [
        f"{shared_prefix} {generate_sentence(rng, rng.randint(5, 40))}"
        for _ in range(40)
    ]
    texts += [generate_sentence(rng, 100) for _ in range(10)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)

    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if similarity(texts[a], texts[b]) >= 0.8
    ]
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in label_connected_components(
            range(len(texts)), edges
        ).items()
    ]
    config = NearDuplicateConfig(block_load=block_load)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, enumerate(texts)), config), expected
    )


@pytest.mark.usefixtures("spread_out")
def test_handles_edge_cases_and_conflicting_columns(spark):
    rng = Random(4)
    long_text = generate_sentence(rng, 100_000)
    nine_words = "a b c d e f g h i"
    cluster_ids = {
        **{
            (1, None): 1,
            (2, None): 2,
            (3, ""): 3,
            (4, ""): 3,
            (5, "?!"): 5,
            (None, nine_words): None,
        },
        **{
            (6, "Two words"): 6,
            (7, "two, WORDS!"): 6,
            (8, long_text): 8,
            (9, apply_random_edits(rng, long_text, 50)): 8,
        },
        **{
            (10, nine_words): 10,
            (11, nine_words[:-2]): 10,
            (12, "la " * 50): 12,
            (13, "la " * 100): 13,
        },
    }
    docs_df = with_conflicting_columns(
        documents(
            spark, [*cluster_ids, (6, "Two words"), (7, "two, WORDS!"), (1, None)]
        )
    )
    assert_same_rows(
        cluster_near_duplicates(docs_df),
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for (doc_id, _), cluster_id in cluster_ids.items()
        ],
    )
    deduplicated_rows = [
        row for row, cluster_id in cluster_ids.items() if row[0] == cluster_id
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df),
        with_conflicting_columns(documents(spark, deduplicated_rows)),
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()

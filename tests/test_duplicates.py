from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from starloom import quality
from starloom.operators.similarity import find_similar_texts
from tests.naive import trim
from tests.tables import (
    OPEN_VALIDITY,
    assert_same_rows,
    read_table,
    tuples,
    write_tables,
)


def is_within_edit_distance(a, b, max_edits):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def find_expected_fuzzy_pairs(id_name_pairs):
    distances = {}
    for (id_a, a), (id_b, b) in combinations(sorted(id_name_pairs), 2):
        if id_a != id_b and is_within_edit_distance(a, b, 2):
            distance = min(
                edits for edits in range(3) if is_within_edit_distance(a, b, edits)
            )
            distances[id_a, id_b] = min(distance, distances.get((id_a, id_b), 2))
    return [(*pair, distance) for pair, distance in distances.items()]


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_similar_texts_match_brute_force(spark, crowd):
    rng = Random(4)
    alphabet = "ab é𝄞"
    texts = set()
    for length in [*range(26), 60]:
        text = "".join(rng.choices(alphabet, k=length))
        for _ in range(16):
            variant = text
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(variant) + 1)
                variant = (
                    variant[:pos]
                    + rng.choice(["", "", *alphabet])
                    + variant[pos + rng.randrange(2) :]
                )
            texts.add(variant)
    pairs_df = find_similar_texts(
        spark.createDataFrame([(text,) for text in texts], "name string"), "name", crowd
    )
    expected = find_expected_fuzzy_pairs((text, text) for text in texts)
    assert_same_rows(
        [(min(a, b), max(a, b), distance) for a, b, distance in tuples(pairs_df)],
        expected,
    )


def test_similar_products_match_brute_force(spark, root):
    current_products = (
        row for row in read_table(root, "dim_product") if row["is_current"]
    )
    expected = find_expected_fuzzy_pairs(
        (row["product_id"], row["product_name"].upper()) for row in current_products
    )
    assert_same_rows(quality.similar_product_names(spark, root), expected)


def test_matching_is_case_insensitive_for_non_ascii_names(spark, tmp_path):
    products = [
        (1, "a", "crème σκευή", 1, *OPEN_VALIDITY),
        (2, "B", "CRÈME ΣΚΕΥΉ", 2, *OPEN_VALIDITY),
    ]
    root = write_tables(tmp_path, dim_product=products)
    assert_same_rows(quality.similar_product_names(spark, root), [("B", "a", 0)])


def test_duplicate_customer_groups_match_brute_force(spark, root):
    ids_by_match_key = defaultdict(set)
    for row in read_table(root, "raw_sales"):
        customer_id, name, postal_code = (
            trim(row[column])
            for column in ("customer_id", "customer_name", "postal_code")
        )
        if customer_id and name and postal_code:
            ids_by_match_key[name.upper(), postal_code].add(customer_id)
    groups = {}
    for ids in ids_by_match_key.values():
        merged = ids.union(*(groups.get(customer_id, ()) for customer_id in ids))
        groups |= dict.fromkeys(merged, merged)
    expected = [
        (customer_id, min(ids), len(ids))
        for customer_id, ids in groups.items()
        if len(ids) > 1
    ]
    assert_same_rows(quality.duplicate_customer_groups(spark, root), expected)

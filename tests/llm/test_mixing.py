import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from starloom.llm.mixing import (
    poisson_quantile,
    compute_sampling_rates,
    resample_documents,
)
from tests.llm.prose import documents, with_conflicting_columns
from tests.tables import assert_same_rows, tuples

CORPUS = [(n, "x" * 10, None, "web") for n in range(9000)] + [
    (-n, "y" * 40, None, "books") for n in range(1, 251)
]


def test_poisson_quantile_matches_reference_inverse_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = list(
        product([1e-12, 0.1, 0.5, 0.9, 0.999999], [1e-4, 0.7, 1.0, 12.5, 2000.0])
    )
    df = spark.createDataFrame(cases, "probability double, mean double")
    result = df.select("*", poisson_quantile(F.col("probability"), F.col("mean")))
    assert_same_rows(result, [(*case, reference_quantile(*case)) for case in cases])


def test_computes_sampling_rates(spark):
    docs_df = documents(spark, CORPUS)
    assert_same_rows(
        compute_sampling_rates(docs_df),
        [("web", 90_000, 0.75, 75 / 90), ("books", 10_000, 0.25, 2.5)],
    )
    books_only_rates = compute_sampling_rates(
        docs_df, {"books": 2, "absent": 5}, scale=0.5
    )
    assert_same_rows(
        books_only_rates, [("web", 90_000, 0.0, 0.0), ("books", 10_000, 1.0, 5.0)]
    )
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs_df, {"web": -1})


def test_mixture_matches_weights_and_order_depends_only_on_seed(spark):
    docs_df = documents(spark, CORPUS)
    rates = compute_sampling_rates(docs_df, {"web": 1, "books": 1}, scale=4)
    mixture = resample_documents(docs_df, rates).toPandas()
    assert mixture.text.str.len().groupby(
        mixture.source
    ).sum().tolist() == pytest.approx([200_000] * 2, rel=0.04)
    assert (
        mixture.shuffle_key.is_monotonic_increasing
        and not mixture.duplicated(["doc_id", "copy"]).any()
    )
    assert (mixture.source[:2000] == "books").mean() == pytest.approx(0.2, abs=0.04)
    assert mixture[mixture.source == "web"].doc_id.nunique() / 9000 == pytest.approx(
        1 - math.exp(-20 / 9), abs=0.015
    )
    assert resample_documents(docs_df.repartition(7), rates).toPandas().equals(mixture)
    assert not resample_documents(docs_df, rates, seed=1).toPandas().equals(mixture)


@pytest.mark.usefixtures("spread_out")
def test_handles_edge_cases_and_extreme_upsampling(spark):
    edge_case_rows = [
        (1, "z", None, "tiny"),
        (2, "x" * 300_000, None, "huge"),
        (3, None, None, "void"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*edge_case_rows, (None, "n" * 50), (4, None), (5, ""), (5, "")]
        )
    )
    docs_df = docs_df.withColumnRenamed("lang", "copy")
    mixture_df = resample_documents(
        docs_df,
        compute_sampling_rates(
            docs_df, {"tiny": 3000, None: 1000, "void": 1}, scale=4000 / 300_051
        ),
    )
    assert sorted(mixture_df.columns) == sorted([*docs_df.columns, "shuffle_key"])
    copy_counts = Counter(tuples(mixture_df.select("doc_id", "copy")))
    copy_indices = sorted(
        copy_index for doc_id, copy_index in copy_counts.elements() if doc_id == 1
    )
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(3000, rel=0.08)
    assert [copy_counts[doc_id, 0] for doc_id in (2, 3, None, 4, 5)] == [0, 0, 1, 1, 2]


def test_empty_input(spark):
    assert resample_documents(
        documents(spark, []), compute_sampling_rates(documents(spark, []))
    ).isEmpty()

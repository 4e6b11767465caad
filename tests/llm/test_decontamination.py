from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.arrays import RaggedArray
from starloom.llm.bm25 import K1, B, BlockMaxIndex, inverse_document_frequency
from starloom.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    split_benchmark_items,
)
from tests.llm.prose import (
    documents,
    apply_random_edits,
    create_dataframe,
    generate_sentence,
    with_conflicting_columns,
    words,
)
from tests.tables import assert_same_rows, get_executed_plan, read_table

ITEMS_SCHEMA = pa.schema({"item_id": "int64", "question": "string", "answer": "string"})


def leaks(df):
    return df.selectExpr("doc_id", "inline(leaks)")


@pytest.mark.parametrize("threshold", [0.21, 0.52, 0.93])
def test_search_matches_brute_force_bm25(threshold):
    rng = np.random.default_rng(1)
    entries, passages = (
        [
            (rng.zipf(1.3, rng.integers(1, max_length)) % 200).tolist()
            for _ in range(150)
        ]
        for max_length in (20, 90)
    )
    doc_freqs = pd.Series(Counter(word for entry in entries for word in set(entry)))
    idf = inverse_document_frequency(doc_freqs, len(entries))
    expected = []
    for entry_id, entry in enumerate(entries):
        scores = {
            w: idf[w] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(entry) / 9))
            for w, tf in Counter(entry).items()
        }
        for query_id, passage in enumerate(passages):
            if (
                score := sum(scores[word] for word in scores.keys() & passage)
                / sum(scores.values())
            ) >= threshold:
                expected.append((query_id, entry_id, float(score)))
    index = BlockMaxIndex(RaggedArray.from_arrow(pa.array(entries)), idf, 9)
    assert len(expected) > 100
    assert_same_rows(
        index.search(RaggedArray.from_arrow(pa.array([*passages, []])), threshold),
        expected,
    )


def test_splits_items_into_question_and_answer(spark):
    cases = {
        "Why? Who? Ann": ("Why? Who?", " Ann"),
        "2+2? ANSWER: 4": ("2+2? ", " 4"),
        "a b\nc": ("a b", "c"),
    }
    cases |= {None: ("", ""), "": ("", "")}
    benchmark_df = create_dataframe(
        spark, pa.schema({"item_id": "int64", "text": "string"}), enumerate(cases)
    )
    assert_same_rows(
        split_benchmark_items(benchmark_df),
        [(n, *parts) for n, parts in enumerate(cases.values())],
    )


def test_finds_leaks_regardless_of_position_and_shard_count(spark):
    rng = Random(2)
    items = [
        (n, generate_sentence(rng, 15 + 5 * n), generate_sentence(rng, 1 + n))
        for n in range(20)
    ]
    item_texts = [f"{question}? Answer: {answer}." for _, question, answer in items]
    texts = [
        f"{generate_sentence(rng, n)} {item_texts[n % 20].upper()} {generate_sentence(rng, n % 7)}"
        for n in range(80)
    ]
    texts += [
        apply_random_edits(rng, item_texts[19], 4),
        items[10][1],
        " ".join(sorted(item_texts[9].split())),
        items[3][2],
    ]
    texts += [generate_sentence(rng, 300) for _ in range(30)]
    docs_df, items = documents(spark, enumerate(texts)), create_dataframe(
        spark, ITEMS_SCHEMA, items
    )

    actual = leaks(find_leaks(docs_df, items)).toArrow()
    expected = [(n, n % 20) for n in range(80)] + [(80, 19), (81, 10)]
    assert_same_rows(actual.select(["doc_id", "item_id"]), expected)
    overlaps = {
        row["doc_id"]: (row["question_overlap"], row["answer_overlap"])
        for row in actual.to_pylist()
    }
    assert {overlaps[n] for n in range(80)} == {(1, 1)} and overlaps[81] == (1, 0)
    assert_same_rows(
        leaks(find_leaks(docs_df, items, ContaminationConfig(shard_words=900))), actual
    )


def test_detects_short_excerpt_of_long_item(spark):
    rng = Random(4)
    item_words = generate_sentence(rng, 200).split()
    ngrams = [
        item_words[start : start + length]
        for length in (13, 9)
        for start in range(0, 180, 3)
    ]
    docs_df = documents(
        spark,
        [
            (n, " ".join(["x", *ngram, "x", generate_sentence(rng, 50)]))
            for n, ngram in enumerate(ngrams)
        ],
    )
    retained_ids = (
        drop_contaminated(
            docs_df,
            create_dataframe(spark, ITEMS_SCHEMA, [(1, " ".join(item_words), None)]),
        )
        .toPandas()
        .doc_id
    )
    assert (retained_ids >= 60).sum() == 60 and (retained_ids < 60).sum() <= 3


def test_handles_edge_cases_and_conflicting_columns(spark):
    rng = Random(3)
    question = generate_sentence(rng, 20)
    answer = generate_sentence(rng, 3000)
    items_df = create_dataframe(
        spark,
        ITEMS_SCHEMA,
        [
            *[(1, question, None)] * 2,
            (None, None, answer),
            (2, None, None),
            (3, "a", ""),
        ],
    )
    clean_rows = [(1, None), (2, ""), (3, "a"), (3, "a")]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                (4, f"{generate_sentence(rng, 100_000)} {question}"),
                (None, answer),
            ],
        )
    )
    result = find_leaks(docs_df.withColumnRenamed("lang", "leaks"), items_df)
    assert_same_rows(
        leaks(result), [(4, 1.0, None, 1.0, 1), (None, None, 1.0, 1.0, None)]
    )
    assert_same_rows(
        drop_contaminated(docs_df, items_df),
        with_conflicting_columns(documents(spark, clean_rows)),
    )


def test_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c d e")]),
            create_dataframe(spark, ITEMS_SCHEMA, []),
        ).count()
        == 1
    )
    assert find_leaks(
        documents(spark, []),
        create_dataframe(spark, ITEMS_SCHEMA, [(1, "a b c", "d e")]),
    ).isEmpty()


def test_report_flags_only_contaminated_documents_without_shuffle(spark, sample):
    items = [
        f" {' '.join(words(item['text']))} " for item in read_table(sample, "benchmark")
    ]
    texts = {
        row["doc_id"]: f" {' '.join(words(row['text']))} "
        for row in read_table(sample, "documents")
    }
    leak_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    report = queries.contamination_report(spark, sample)
    assert_same_rows(
        report.select(report.columns[:3]),
        [(n, count > 0, count) for n, count in leak_counts.items()],
    )
    assert (
        "Exchange" not in get_executed_plan(report)
        and get_executed_plan(report).count("ArrowEvalPython") == 1
    )

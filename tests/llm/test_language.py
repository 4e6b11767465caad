import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.language import (
    MAX_LANGUAGES,
    identify_language,
    filter_by_language,
    train_language_model,
)
from starloom.llm.pieces import Lattice, Vocabulary
from tests.llm.prose import (
    SYLLABLES,
    documents,
    generate_sentence,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, read_table

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"aba", b"bab", b" abab"]


def iter_segmentations(text):
    if not text:
        yield ()
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in iter_segmentations(text.removeprefix(piece))
            )


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rng = Random(1)
    rows = [
        (None, generate_sentence(rng, 40, lang), lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]
    rows += [
        *rows[:1] * 50,
        (1, None, "silent"),
        (2, "123", "numeric"),
        (3, "no label", None),
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary,
        documents_per_language=30,
    )


def test_forward_backward_matches_exhaustive_segmentation():
    vocabulary = Vocabulary(PIECES)
    words = ["abab", "b", "ababab", "bbaab"]
    word_counts = np.array([2, 1, 3, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(vocabulary.size))
    likelihoods, piece_counts = [], Counter()
    for word, word_count in zip(words, word_counts, strict=True):
        segmentation_probs = {
            segmentation: math.prod(probabilities[list(segmentation)])
            for segmentation in iter_segmentations(f" {word}".encode())
        }
        likelihoods.append(sum(segmentation_probs.values()))
        for segmentation, probability in segmentation_probs.items():
            for piece_id in segmentation:
                piece_counts[piece_id] += word_count * probability / likelihoods[-1]
    lattice = Lattice(vocabulary, pa.array(words))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities, word_counts) == pytest.approx(
        [piece_counts[n] for n in range(vocabulary.size)]
    )


def test_identifies_language_of_short_unseen_texts(spark, model):
    rng = Random(2)
    rows = [
        (n, generate_sentence(rng, 6, lang).upper(), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    assert model.languages == sorted(SYLLABLES)
    assert model.probabilities.sum(axis=1) == pytest.approx(1)
    assert (
        identify_language(documents(spark, rows), model)
        .where("lang_pred != lang")
        .isEmpty()
    )


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    rng = Random(3)
    south_text = generate_sentence(rng, 100_000, "south")
    texts = [
        None,
        "",
        " 12 _ !",
        "\N{COMBINING ACUTE ACCENT}",
        south_text,
        south_text,
        "thing" * 100_000,
        "καλημέρα κόσμε",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts))
    ).withColumnRenamed("source", "score")
    result = identify_language(docs_df, model)
    expected = [*[("und", 0)] * 4, ("south", 1), ("south", 1), ("north", 1)]
    actual = result.orderBy("doc_id").select("lang_pred", "score").collect()
    assert (
        actual[:-1] == expected
        and actual[-1].lang_pred in SYLLABLES
        and actual[-1].score < 0.01
    )
    assert sorted(result.columns) == sorted([*docs_df.columns, "lang_pred"])
    assert_same_rows(
        filter_by_language(docs_df, model), docs_df.where("doc_id IN (4, 5, 6)")
    )
    assert_same_rows(
        filter_by_language(docs_df, model, ["north"]).select("doc_id"), [(6,)]
    )


def test_empty_input(spark, vocabulary, model):
    untrained_model = train_language_model(documents(spark, []), vocabulary)
    assert identify_language(documents(spark, [(1, "word")]), untrained_model).first()[
        -2:
    ] == ("und", 0)
    assert identify_language(documents(spark, []), model).isEmpty()


def test_rejects_too_many_labels(spark, vocabulary):
    with pytest.raises(ValueError, match="different labels"):
        train_language_model(
            documents(spark, [(n, "word", str(n)) for n in range(MAX_LANGUAGES + 1)]),
            vocabulary,
        )


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample, "documents")}
    predictions = queries.language_predictions(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.99
    )

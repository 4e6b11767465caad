import re
from random import Random

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.arrays import RaggedArray, coalesce_arrays
from starloom.llm.scoring import COUNTS_PER_TASK, score_documents, train_masked_model
from starloom.llm.window_network import NetworkShape, WindowNetwork
from starloom.sources.scratch import materialize
from tests.llm.prose import documents, with_conflicting_columns
from tests.tables import get_executed_plan, read_table

SMALL_MODEL_SHAPE = NetworkShape(window=2, width=4, hidden=5, radix=3)
FLOAT32_TOLERANCE = 1e-5


def network():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.5, SMALL_MODEL_SHAPE.initial_weights(0).shape)
    return WindowNetwork(
        SMALL_MODEL_SHAPE, rng.integers(0, 50, SMALL_MODEL_SHAPE.tokens), weights
    )


def compute_log_probabilities(net, *texts):
    return net.log_probabilities(
        RaggedArray(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    )


def generate_markov_text(rng, length):
    """Generate a synthetic word sequence in which each word has two possible successors."""
    state = rng.randrange(40)
    return [
        f"w{(state := (state * 7 + rng.randint(1, 2)) % 40)}" for _ in range(length)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(2)
    rows = [
        (n, " ".join([*generate_markov_text(rng, 400), f"rare{n}"])) for n in range(400)
    ] + [(None, None), (None, "")] * 2
    return train_masked_model(
        with_conflicting_columns(documents(spark, rows)), NetworkShape(radix=5)
    )


def test_masked_token_probabilities_sum_to_one():
    assert sum(
        np.exp(compute_log_probabilities(network(), [4, 9, token, 2])[2])
        for token in range(SMALL_MODEL_SHAPE.tokens)
    ) == pytest.approx(1)


def test_context_window_is_bidirectional_and_respects_document_boundaries():
    net, text = network(), [1, 2, 3, 4, 5, 6, 7]
    changed = [
        compute_log_probabilities(net, [*text[:n], 20, *text[n + 1 :]])[3]
        != compute_log_probabilities(net, text)[3]
        for n in range(7)
    ]
    assert changed == [False, True, True, True, True, True, False]
    assert compute_log_probabilities(net, [8] * 1020, text, [9])[
        1020:-1
    ] == pytest.approx(compute_log_probabilities(net, text))


def test_gradients_match_finite_differences():
    net, text = network(), np.array([3, 1, 4, 1, 5])
    segment, _ = RaggedArray(text, np.array([0, 5])).padded(
        SMALL_MODEL_SHAPE.window, SMALL_MODEL_SHAPE.tokens
    )
    gradient = np.zeros_like(net.weights)
    (embeddings, hidden, output), (position_gradients, hidden[:], output[:]) = (
        SMALL_MODEL_SHAPE.split(gradient),
        net.gradients(segment),
    )
    np.add.at(embeddings, segment, position_gradients)
    step = np.random.default_rng(2).normal(0, 1e-7, gradient.shape)
    perturbed_net = WindowNetwork(
        SMALL_MODEL_SHAPE, net.token_counts, net.weights + step
    )
    assert compute_log_probabilities(net, text).sum() - compute_log_probabilities(
        perturbed_net, text
    ).sum() == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_coalesce_arrays_yields_each_value_once():
    batches = coalesce_arrays(np.split(np.arange(10), [1, 1, 3, 8]), 3)
    assert [batch.tolist() for batch in batches] == [[0, 1, 2], [3, 4, 5, 6, 7], [8, 9]]
    assert not list(coalesce_arrays([np.arange(0)], 3))


def test_counts_every_word_in_corpus(model):
    assert model.predictor.network.token_counts.sum() == 400 * 401
    assert model.word_counts.count() == 440


@pytest.mark.parametrize("counts_per_task", [1, 100, COUNTS_PER_TASK])
def test_word_probabilities_match_frequencies_when_words_outnumber_tokens(
    spark, counts_per_task
):
    word_counts = {f"w{n}": n for n in range(1, 101)}
    corpus_df = documents(
        spark, [(n, f"{word} " * n) for word, n in word_counts.items()]
    )
    unigram_model = train_masked_model(corpus_df, SMALL_MODEL_SHAPE, epochs=0)
    scored_df = score_documents(
        documents(spark, [(n, word) for word, n in word_counts.items()]),
        unigram_model,
        counts_per_task,
    )
    probabilities = {
        row.text: np.exp(row.pseudo_log_likelihood) for row in scored_df.collect()
    }
    assert sum(probabilities.values()) == pytest.approx(1, rel=FLOAT32_TOLERANCE)
    assert probabilities == pytest.approx(
        {word: n / sum(word_counts.values()) for word, n in word_counts.items()},
        rel=0.01,
    )


@pytest.mark.usefixtures("spread_out")
def test_dropped_text_column_is_pruned_before_shuffle(spark, model):
    scored_df = score_documents(
        materialize(documents(spark, [(1, "w1 w8")])), model
    ).drop("text")
    shuffled_columns = re.findall(
        r"Exchange .*\n.*?Project (.*)", get_executed_plan(scored_df)
    )
    assert shuffled_columns and not any(
        re.search(r"(text|row)#\d+[,\]]", columns) for columns in shuffled_columns
    )


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    rng = Random(3)
    texts = [generate_markov_text(rng, 100) for _ in range(20)]
    rows = [(0, " ".join(text)) for text in texts] + [
        (1, " ".join(rng.sample(text, 100))) for text in texts
    ]
    perplexities = (
        score_documents(documents(spark, rows), model)
        .toPandas()
        .groupby("doc_id")
        .pseudo_perplexity
    )
    assert perplexities.max()[0] < 4 and perplexities.min()[1] > 40


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    texts = [None, "", " \n", "never seen", "never seen", "w1 " * 200_000]
    input_df = with_conflicting_columns(
        documents(spark, enumerate(texts))
    ).withColumnRenamed("lang", "n_tokens")
    scored_df = score_documents(input_df, model)
    scores = [row[-3:] for row in scored_df.orderBy("doc_id").collect()]
    assert scores[:3] == [(0, 0, None)] * 3 and scores[3] == pytest.approx(
        scores[4], rel=FLOAT32_TOLERANCE
    )
    assert [row[0] for row in scores[3:]] == [2, 2, 200_000] and np.isfinite(
        scores[3:]
    ).all()
    assert len(scored_df.columns) == len(input_df.columns) + 2


def test_empty_corpus_yields_uniform_model(spark):
    untrained_model = train_masked_model(documents(spark, []), SMALL_MODEL_SHAPE)
    assert score_documents(documents(spark, []), untrained_model).isEmpty()
    assert score_documents(documents(spark, [(1, "a b")]), untrained_model).first()[
        -1
    ] == pytest.approx(SMALL_MODEL_SHAPE.tokens)


def test_most_low_quality_sample_documents_are_perplexity_outliers(spark, sample):
    perplexities = {
        row.doc_id: row.pseudo_perplexity
        for row in queries.pseudo_likelihoods(spark, sample).collect()
    }
    labels = read_table(sample, "labels")
    low_quality, high_quality = (
        [perplexities[row["doc_id"]] for row in labels if row["quality"] == label]
        for label in (0, 1)
    )
    lower_bound, upper_bound = np.quantile(high_quality, [0.05, 0.95])
    assert (
        np.mean([not lower_bound <= score <= upper_bound for score in low_quality])
        > 0.5
    )

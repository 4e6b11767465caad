"""Score documents by masked pseudo-likelihood (Salazar et al. 2020), using a network trained on the corpus itself.

Training uses every document once per epoch and never shuffles the text. In each stage, every task trains on its own
partition and Spark averages the weight deltas, so only one copy of the weights is collected to the driver.

The vocabulary is unbounded. A word's probability is the predicted probability of its token times the word's relative
frequency within that token. The word counts behind these frequencies are stored in a table that grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import explode_records, sum_columns
from starloom.llm.arrays import RaggedArray, coalesce_arrays
from starloom.llm.texts import (
    digest,
    hash_words,
    apply_text_udf,
    sanitize_text,
    iter_text_slices,
)
from starloom.llm.window_network import AdaGradTrainer, NetworkShape, WindowNetwork
from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace, materialize

# Fraction of token IDs reserved as shared hash buckets for words too rare to get a dedicated token.
_SHARED_TOKEN_FRACTION = 1 / 8

# Tasks receive the counts of words whose relative frequency exceeds 1 / COUNTS_PER_TASK. Fewer than COUNTS_PER_TASK
# words can qualify, so the counts take at most 64 MB.
COUNTS_PER_TASK = 2**22

# Approximate number of words (32 MB of hashes) pre-aggregated at once. Larger batches leave Spark fewer rows to sum.
_WORDS_PER_COUNT_BATCH = 2**22


@dataclass(frozen=True)
class TokenModel:
    """The model state sent to tasks. The most frequent `words` have dedicated tokens; the rest share hash buckets."""

    words: pd.Index
    network: WindowNetwork

    def tokens(self, words: RaggedArray) -> RaggedArray:
        token_ids = self.words.get_indexer(words.values)
        oov_idx = np.flatnonzero(token_ids < 0)
        token_ids[oov_idx] = len(self.words) + words.values[
            oov_idx
        ] % _count_shared_tokens(self.network.shape)
        return RaggedArray(token_ids, words.offsets)

    def score(self, word_counts: pd.Series, texts: pa.Array) -> pa.Array:
        """Return `n_tokens`, `least_score` and `rare_words` for each text.

        `rare_words` are the shared-token words missing from `word_counts`. `least_score` is a lower bound on the
        score that assumes a count of 1 for each of them.
        """
        words = hash_words(texts, verbatim=True)
        tokens = self.tokens(words)
        log_probs = self.network.log_probabilities(tokens)
        oov_idx = np.flatnonzero(tokens.values >= len(self.words))
        oov_counts = word_counts.reindex(words.values[oov_idx], fill_value=0).to_numpy()
        token_counts = self.network.token_counts[tokens.values[oov_idx]]
        rare_idx = oov_idx[oov_counts == 0]
        log_probs[oov_idx] += np.log(
            np.maximum(oov_counts, 1) / np.maximum(token_counts, 1)
        )
        min_scores = np.bincount(tokens.owners, log_probs, len(tokens)).astype(
            np.float64
        )
        rare_words = RaggedArray(
            words.values[rare_idx], np.searchsorted(rare_idx, words.offsets)
        ).to_arrow()
        fields = {
            "n_tokens": tokens.lengths,
            "least_score": min_scores,
            "rare_words": rare_words,
        }
        return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class MaskedModel:
    """A token `predictor` and a `word_counts` table with the corpus count (`uses`) of each hashed `word`."""

    predictor: TokenModel
    word_counts: DataFrame


def train_masked_model(
    documents: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    stages: int = 3,
    rate: float = 0.1,
    seed: int = 0,
) -> MaskedModel:
    """Count words and train the network on the full `text` of every document. Other columns are ignored.

    Each epoch splits the texts into `stages` by hash. Each stage is twice the size of the previous one, so tasks
    synchronize on common weights early. Duplicate rows count each time, and null texts are treated as empty. A corpus
    with no words gives a uniform model. The weights depend slightly on how the input is partitioned.
    """
    texts = documents.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word long, uses long")
    word_counts = materialize(partial_counts.groupBy("word").agg(*sum_columns("uses")))
    predictor = _build_unigram_model(word_counts, shape, seed)
    for epoch in range(epochs):
        bucket = (
            F.pmod(F.xxhash64(F.lit(seed + epoch), "text"), F.lit(2**stages - 1)) + 1
        )
        for stage in range(stages):
            predictor = _train_stage(
                predictor, texts.where(F.shiftright(bucket, stage) == 1), rate
            )
    return MaskedModel(predictor, word_counts)


def score_documents(
    documents: DataFrame, model: MaskedModel, counts_per_task: int = COUNTS_PER_TASK
) -> DataFrame:
    """Add `n_tokens` (the word count of the full `text`), `pseudo_log_likelihood` and `pseudo_perplexity` columns.

    Words keep their case and punctuation, and unseen words get a count of 1. Garbled text has high perplexity and
    repetitive text has very low perplexity. Identical texts get identical scores. A null or blank text has 0 tokens,
    a log-likelihood of 0 and a null perplexity. All rows are preserved, including duplicates, and existing columns
    with these three names are replaced. Scores are joined back to the rows, so texts are shuffled only if the caller
    keeps that column.

    `counts_per_task` controls which word counts are sent to tasks and which are joined. It does not affect the result.
    """
    is_frequent = (
        F.col("uses")
        > float(model.predictor.network.token_counts.sum()) / counts_per_task
    )
    frequent = model.word_counts.where(is_frequent).toArrow()
    score_fn = partial(
        model.predictor.score,
        pd.Series(frequent["uses"].to_numpy(), frequent["word"].to_numpy()),
    )
    score_col = apply_text_udf(
        score_fn, "struct<n_tokens: long, least_score: double, rare_words: array<long>>"
    )
    join_key = digest(sanitize_text()).alias("digest")
    with ScratchSpace(documents.sparkSession) as scratch:
        scored = documents.select(join_key, "text").select(
            "digest", explode_records([score_col])
        )
        scored = scratch.keep(
            scored.withColumn("number", F.monotonically_increasing_id())
        )
        scores_by_digest = materialize(
            _adjust_rare_word_scores(scored, model.word_counts.where(~is_frequent))
        )
    keyed_rows = documents.drop("n_tokens", "pseudo_log_likelihood").select(
        join_key, F.struct("*").alias("row")
    )
    return (
        lookup(keyed_rows, scores_by_digest, "digest")
        .select("row.*", "n_tokens", "pseudo_log_likelihood")
        .withColumn(
            "pseudo_perplexity",
            F.exp(-F.try_divide("pseudo_log_likelihood", "n_tokens")),
        )
    )


def _adjust_rare_word_scores(scored: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return one score per `digest`, corrected with the actual counts of its rare words.

    Frequent words, which would skew the join, are already excluded. Both sides grow with the data, so neither is
    broadcast.
    """
    occurrences = scored.select("number", F.explode("rare_words").alias("word"))
    occurrences = occurrences.join(word_counts.where("uses > 1").hint("merge"), "word")
    adjustments = occurrences.groupBy("number").agg(F.sum(F.log("uses")).alias("gain"))
    adjusted_score = F.col("least_score") + F.coalesce("gain", F.lit(0.0))
    return (
        scored.join(adjustments, "number", "left")
        .groupBy("digest", "n_tokens")
        .agg(F.max(adjusted_score).alias("pseudo_log_likelihood"))
    )


def _count_shared_tokens(shape: NetworkShape) -> int:
    return max(int(shape.tokens * _SHARED_TOKEN_FRACTION), 1)


def _build_unigram_model(
    word_counts: DataFrame, shape: NetworkShape, seed: int
) -> TokenModel:
    """Build the untrained model from word counts. At most one row per token is collected to the driver."""
    num_buckets = _count_shared_tokens(shape)
    top_words = (
        word_counts.orderBy(F.desc("uses"), "word")
        .limit(shape.tokens - num_buckets)
        .toArrow()
    )
    buckets = (
        word_counts.groupBy(F.pmod("word", F.lit(num_buckets)))
        .agg(F.sum("uses"))
        .toArrow()
    )
    vocab, vocab_counts = (column.to_numpy() for column in top_words.columns)
    bucket_ids, bucket_counts = (column.to_numpy() for column in buckets.columns)

    token_counts = np.zeros(shape.tokens)
    token_counts[: len(vocab)] = vocab_counts
    token_counts[len(vocab) + bucket_ids] = bucket_counts
    np.subtract.at(token_counts, len(vocab) + vocab % num_buckets, vocab_counts)
    return TokenModel(
        pd.Index(vocab), WindowNetwork(shape, token_counts, shape.initial_weights(seed))
    )


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[RaggedArray]:
    return (
        hash_words(texts, verbatim=True)
        for batch in batches
        for texts in iter_text_slices(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in coalesce_arrays(
        (words.values for words in _words(batches)), _WORDS_PER_COUNT_BATCH
    ):
        words, counts = np.unique(chunk, return_counts=True)
        yield pa.record_batch({"word": words, "uses": counts})


def _train_stage(model: TokenModel, texts: DataFrame, rate: float) -> TokenModel:
    """Train one stage, updating each weight row by the token-weighted mean delta of the tasks that changed it."""
    network = model.network
    deltas = texts.mapInArrow(
        partial(_train_partition, model, rate),
        "row long, tokens double, change array<float>",
    )
    mean_deltas = (
        F.sum(F.col("change")[k] * F.col("tokens")) / F.sum("tokens")
        for k in range(network.shape.width)
    )
    rows, *columns = (
        column.to_numpy()
        for column in deltas.groupBy("row").agg(*mean_deltas).toArrow().columns
    )
    weights = network.weights.copy()
    weights[rows] += np.column_stack(columns)
    return replace(
        model, network=WindowNetwork(network.shape, network.token_counts, weights)
    )


def _train_partition(
    model: TokenModel, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trainer = AdaGradTrainer(model.network, rate)
    num_tokens = 0
    for tokens in map(model.tokens, _words(batches)):
        trainer.learn(tokens)
        num_tokens += len(tokens.values)
    weight_delta = trainer.network.weights - model.network.weights
    rows = np.flatnonzero(weight_delta.any(axis=1))
    deltas = RaggedArray(
        weight_delta[rows].ravel(), np.arange(len(rows) + 1) * weight_delta.shape[1]
    )
    yield pa.record_batch(
        {
            "row": rows,
            "tokens": np.full(len(rows), float(num_tokens)),
            "change": deltas.to_arrow(),
        }
    )

"""Language identification using unigram models that marginalize over all segmentations of a text.

All languages share one public vocabulary of subword pieces, and each learns its own piece probabilities by expectation
maximisation (Kudo 2018). Pieces never cross word boundaries, so the forward algorithm runs once per distinct word in a
slice.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import explode_records
from starloom.llm.pieces import Lattice, Vocabulary
from starloom.llm.texts import apply_text_udf, sanitize_text, iter_text_slices
from starloom.operators.tasks import spread
from starloom.sources.scratch import ScratchSpace

UNDETERMINED = "und"

# Cap the number of labels because the model is a languages x pieces matrix that is shipped to every executor.
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is distributed uniformly over all pieces.
_SMOOTHING = 0.01
_SLICE_BYTES, _LATTICE_WORDS = 2**22, 2**14


@dataclass(frozen=True)
class LanguageModel:
    """A unigram model with one row of piece probabilities per language."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a languages x texts log-likelihood matrix, plus a final uniform-model row for unknown languages."""
        text_indices, words = _words(texts)
        models = [
            *self.probabilities,
            np.full(self.vocabulary.size, 1 / self.vocabulary.size),
        ]
        word_scores = np.empty((len(models), len(words.dictionary)), np.float32)
        for start in range(0, len(words.dictionary), _LATTICE_WORDS):
            chunk = slice(start, start + _LATTICE_WORDS)
            lattice = Lattice(self.vocabulary, words.dictionary[chunk])
            word_scores[:, chunk] = [lattice.log_likelihoods(model) for model in models]
        word_indices = words.indices.to_numpy()
        return np.array(
            [
                np.bincount(text_indices, row[word_indices], len(texts))
                for row in word_scores
            ]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its posterior probability under a uniform prior."""
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            log_likelihoods = self.log_likelihoods(texts)[:, rows_with_letters]
            odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
            language_ids[rows_with_letters] = log_likelihoods[:-1].argmax(axis=0)
            scores[rows_with_letters] = odds[:-1].max(axis=0) / odds.sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train_language_model(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 10_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities on the `text` and `lang` columns. Other columns are ignored.

    Languages with more than `documents_per_language` rows are downsampled to about that many by hashing the text.
    Texts are deduplicated within each language. Rows with a null label or no letters are skipped; if no rows remain,
    the model has no languages.
    """
    labelled = labelled.select("lang", sanitize_text().alias("text")).where(
        F.isnotnull("lang")
    )
    labelled = labelled.where(F.col("text").rlike(r"\p{L}"))
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    label_stats = (
        labelled.groupBy("lang")
        .agg(F.count("*"), F.min(sample_key))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} different labels."
        )
    languages = [lang for lang, *_ in label_stats]
    model = LanguageModel(
        vocabulary,
        languages,
        np.full((len(languages), vocabulary.size), 1 / vocabulary.size),
    )
    if not languages:
        return model

    language_id = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    cutoffs = F.lit(
        [
            max(documents_per_language / row_count, min_key)
            for _, row_count, min_key in label_stats
        ]
    )
    sample = (
        labelled.where(sample_key <= cutoffs[language_id])
        .select(language_id.alias("language"), "text")
        .distinct()
    )
    words = sample.mapInArrow(_count_words, "language int, word string, uses long")
    with ScratchSpace(labelled.sparkSession) as scratch:
        words = scratch.keep(
            spread(
                words.groupBy("language", "word").agg(F.sum("uses").alias("uses")),
                "word",
            )
        )
        for _ in range(iterations):
            model = _run_em_step(model, words)
    return model


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, computed from the full `text` and no other column.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. A
    text in an unknown language gets the closest known language with a score near 0. Ties go to the first language
    by name. All rows are preserved, including duplicates; existing `lang_pred` and `score` columns are replaced.
    """
    return documents.drop("lang_pred", "score").select(
        "*", explode_records([_predict_language(model)])
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.8,
) -> DataFrame:
    """Keep rows that `identify_language` assigns to one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Rows are returned unchanged.
    """
    prediction = _predict_language(model)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return documents.where(is_allowed & (prediction["score"] >= min_score))


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_udf(
        model.predict,
        "struct<lang_pred: string, score: double>",
        slice_bytes=_SLICE_BYTES,
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenize into lowercase runs of letters. Return each word's text index and the dictionary-encoded words."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
        tokens.flatten().filter(is_word).dictionary_encode(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(batches):
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            _, words = _words(texts)
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(counts)),
                    "word": words.dictionary,
                    "uses": counts,
                }
            )


def _run_em_step(model: LanguageModel, words: DataFrame) -> LanguageModel:
    """Run one expectation maximisation step. The driver collects at most one count per language and piece."""
    expected = words.mapInArrow(
        partial(_compute_expected_piece_counts, model),
        "language int, piece long, uses double",
    )
    totals = (
        expected.groupBy("language", "piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros_like(model.probabilities)
    counts[totals["language"].to_numpy(), totals["piece"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING / model.vocabulary.size
    return LanguageModel(model.vocabulary, model.languages, smoothed)


def _compute_expected_piece_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for language, batch in _group_by_language(batches):
        lattice = Lattice(model.vocabulary, batch["word"])
        totals[language] += lattice.expected_counts(
            model.probabilities[language.as_py()], batch["uses"].to_numpy()
        )
    for language, counts in totals.items():
        pieces = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(pieces)),
                "piece": pieces,
                "uses": counts[pieces],
            }
        )


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language, batch.filter(pc.equal(batch["language"], language))

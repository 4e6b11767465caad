"""Benchmark decontamination: detect training documents that leak a benchmark's questions or answers.

Benchmark items are indexed with BM25, and every passage of every document is used as a query. Candidates are verified
by their n-gram overlap with the item's question and answer. The index is shipped to the executors, so the documents
are never shuffled. A benchmark that is too large for one index is searched one shard at a time.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starloom.functions.rows import named, sum_or_zero
from starloom.llm.arrays import RaggedArray, lengths_to_offsets, expand_ranges
from starloom.llm.bm25 import BlockMaxIndex, inverse_document_frequency
from starloom.llm.texts import SLICE_BYTES, hash_words, apply_text_udf, sanitize_text
from starloom.sources.scratch import ScratchSpace

# Words per index entry. Items are indexed and documents are searched in sliding windows with 50% overlap. Query
# passages are twice as long as entries, so every copy of an entry is fully contained in some passage.
ENTRY_WORDS = 16

# Each slice of documents is scored as a passages x blocks matrix, so a larger index requires smaller slices.
_SLICE_BYTES_TIMES_BLOCKS = 2**27

_ANSWER_LABEL_PATTERN = r"(?is)\A(.*)\banswer\s*:(.*)\z"
_QUESTION_MARK_PATTERN = r"(?s)\A(.*\?)(.*)\z"


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings that determine when a document leaks a benchmark item.

    min_score: minimum BM25 score for a passage to retrieve an entry, as a fraction of the entry's self-match score.
    gram_words: n-gram size. A question or answer word is matched if it is in an n-gram (or the whole part, if
        shorter) that also occurs near the passage. Items with fewer words never match.
    min_overlap: minimum fraction of matched words for a question or answer to count as leaked.
    telling_words: number of matched words that rules out a chance match. Required if only one of the two parts has
        leaked, and sufficient on its own if the words are copied contiguously.
    shard_words: approximate number of words per index shard. Does not affect results.
    """

    min_score: float = 0.5
    gram_words: int = 4
    min_overlap: float = 0.7
    telling_words: int = 13
    shard_words: int = 1_000_000


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer` columns.

    The answer follows the last "Answer:", falling back to the last question mark. If neither is present, the item is
    treated as a completion task and its second half is the answer. A null text yields two empty strings.
    """
    text = sanitize_text()
    words = F.split(F.trim(text), r"\s+")
    half = F.ceil(F.size(words) / 2).cast("int")

    def extract_part(group: int, fallback_words: Column) -> Column:
        matches = (
            F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))
            for pattern in (_ANSWER_LABEL_PATTERN, _QUESTION_MARK_PATTERN)
        )
        return F.coalesce(*matches, F.array_join(fallback_words, " "))

    question = extract_part(1, F.slice(words, 1, half))
    answer = extract_part(2, F.slice(words, half + 1, half))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add a `leaks` column of the items (`item_id`, `question`, `answer`) leaked anywhere in `text`, worst first.

    Each leak holds `question_overlap` and `answer_overlap` (the fraction of matched words, or null if that part is
    null or has no words), a `bm25` score from 0 to 1, and the `item_id`. Matching ignores case and punctuation.

    `leaks` is empty for null or empty texts, and when there are no items. Items are deduplicated, and a null
    `item_id` is reported as null. All document rows are preserved; an existing `leaks` column is replaced.
    """
    return _with_leaks(documents.drop("leaks"), items, config).select("row.*", "leaks")


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak and return the rest unchanged."""
    return (
        _with_leaks(documents, items, config)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    documents: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each `row` with its `leaks`, materializing between shards so only one index is in memory at a time."""
    result = documents.select(F.struct("*").alias("row"), F.array().alias("leaks"))
    scratch = None
    for shard_id, shard in enumerate(_build_index_shards(items, config)):
        if shard_id:
            previous_scratch = scratch
            scratch = ScratchSpace(documents.sparkSession)
            result = scratch.keep(result)
            if previous_scratch:
                previous_scratch.discard()
        slice_bytes = min(
            SLICE_BYTES, _SLICE_BYTES_TIMES_BLOCKS // max(shard.index.blocks, 1)
        )
        shard_leaks = apply_text_udf(
            shard.leaks, from_arrow_type(shard.result_type), "row.text", slice_bytes
        )
        result = result.select(
            "row",
            F.explode(
                F.array(F.sort_array(F.concat("leaks", shard_leaks), asc=False))
            ).alias("leaks"),
        )
    return result


class _IndexShard:
    """A shard of benchmark items and its BM25 index."""

    def __init__(
        self,
        items: pa.Table,
        idf: pd.Series,
        mean_length: float,
        config: ContaminationConfig,
    ):
        self._rule = config
        self._ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_pylist()
        self._words = RaggedArray.from_arrow(items["words"].combine_chunks())
        score_fields = dict.fromkeys(
            ("question_overlap", "answer_overlap", "bm25"), pa.float64()
        )
        self.result_type = pa.list_(
            pa.struct({**score_fields, "item_id": items["item_id"].type})
        )

        entries, self._item_of_entry, _ = _sliding_windows(self._words, ENTRY_WORDS)
        self.index = BlockMaxIndex(entries, idf, mean_length)

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        passages, text_indices, starts = _sliding_windows(words, 2 * ENTRY_WORDS)

        # Split each text into segments of the item's length, so all hits in a segment are verified together.
        hits = defaultdict(float)
        for passage_idx, entry_idx, score in self.index.search(
            passages, self._rule.min_score
        ):
            item_idx = self._item_of_entry[entry_idx]
            key = (
                text_indices[passage_idx],
                item_idx,
                starts[passage_idx] // len(self._words[item_idx]),
            )
            hits[key] = max(hits[key], score)

        matches_by_text = [{} for _ in range(len(texts))]
        for (text_idx, item_idx, segment), score in hits.items():
            length = len(self._words[item_idx])
            context = words[text_idx][
                max(segment - 1, 0) * length : (segment + 2) * length + 2 * ENTRY_WORDS
            ]
            if match := self._verify(item_idx, context.tolist()):
                best_match, best_score = matches_by_text[text_idx].get(
                    item_idx, (match, score)
                )
                matches_by_text[text_idx][item_idx] = max(best_match, match), max(
                    best_score, score
                )
        leaks = [
            [
                (*overlaps, round(score, 9), self._ids[idx])
                for idx, ((_, *overlaps), score) in matches.items()
            ]
            for matches in matches_by_text
        ]
        return pa.array(leaks, self.result_type)

    def _verify(
        self, item_idx: int, context: list[int]
    ) -> tuple[int, float | None, float | None] | None:
        """Return (matched word count, question overlap, answer overlap), or None if the item has not leaked."""
        words = self._words[item_idx].tolist()
        answer_start = self._question_words[item_idx]
        config = self._rule
        parts = words[:answer_start], words[answer_start:]
        match_counts = [
            _count_matched_words(part, context, min(config.gram_words, len(part)))
            for part in parts
        ]
        overlaps = [
            count / len(part) if part else None
            for count, part in zip(match_counts, parts, strict=True)
        ]
        leaked = [
            overlap >= config.min_overlap for overlap in overlaps if overlap is not None
        ]
        is_significant = any(leaked) and sum(match_counts) >= config.telling_words
        if (
            all(leaked)
            or is_significant
            or _count_matched_words(words, context, config.telling_words)
        ):
            return sum(match_counts), *overlaps
        return None


def _sliding_windows(
    texts: RaggedArray, width: int
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return windows covering each text with 50% overlap, plus each window's text index and start offset."""
    text_indices, window_indices = expand_ranges(
        0, np.maximum((texts.lengths - 1) // (width // 2), 1)
    )
    starts = window_indices * (width // 2)
    lengths = np.minimum(texts.lengths[text_indices] - starts, width)
    _, word_indices = expand_ranges(texts.offsets[text_indices] + starts, lengths)
    return (
        RaggedArray(texts.values[word_indices], lengths_to_offsets(lengths)),
        text_indices,
        starts,
    )


def _count_matched_words(part: list[int], context: list[int], ngram_size: int) -> int:
    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[offset:] for offset in range(ngram_size)), strict=False)

    context_ngrams = set(iter_ngrams(context))
    starts = [
        start
        for start, ngram in enumerate(iter_ngrams(part))
        if ngram in context_ngrams
    ]
    return len({start + offset for start in starts for offset in range(ngram_size)})


def _build_index_shards(
    items: DataFrame, config: ContaminationConfig
) -> Iterator[_IndexShard]:
    """Yield at least one index shard. IDF and mean entry length are computed over all items, not per shard."""
    spark = items.sparkSession
    question, answer = (
        apply_text_udf(lambda texts: hash_words(texts).to_arrow(), "array<long>", name)
        for name in ("question", "answer")
    )
    length = F.size("words")
    is_indexed = length >= config.gram_words
    num_entries = F.when(
        is_indexed, F.greatest(F.floor((length - 1) / (ENTRY_WORDS // 2)), F.lit(1))
    )
    aggregates = {
        "items": F.count(num_entries),
        "entries": sum_or_zero(num_entries),
        "words": sum_or_zero(length + (num_entries - 1) * (ENTRY_WORDS // 2)),
    }
    hashed = items.select(
        "item_id",
        *named(
            {"words": F.concat(question, answer), "question_words": F.size(question)}
        ),
    )
    with ScratchSpace(spark) as scratch:
        stored = scratch.write(hashed.distinct(), aggregates)
        indexed = stored.read(spark).where(is_indexed)
        metrics = stored.figures
        num_shards = max(math.ceil(metrics["words"] / config.shard_words), 1)
        for shard_id in range(num_shards):
            in_shard = (
                F.pmod(F.xxhash64("item_id", "words"), F.lit(num_shards)) == shard_id
            )
            words = indexed.select(
                in_shard.alias("own"),
                F.explode(F.array_distinct("words")).alias("word"),
            )
            words = words.groupBy("word").agg(
                F.count("*").alias("items"), F.bool_or("own").alias("own")
            )
            words = words.where("own").toArrow()
            idf = pd.Series(
                inverse_document_frequency(words["items"].to_numpy(), metrics["items"]),
                words["word"].to_numpy(),
            )
            yield _IndexShard(
                indexed.where(in_shard).toArrow(),
                idf,
                metrics["words"] / max(metrics["entries"], 1),
                config,
            )

"""Build a training mixture: language filtering, deduplication, decontamination, PII redaction and source mixing.

Each stage reads the previous stage's output and fits any models or statistics on that data. Its result is written as
Parquet to the shared checkpoint directory, so losing an executor only reruns tasks of the current stage.

Every stage processes texts of any length without truncation, passes extra columns through regardless of their names,
and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import drop_contaminated, split_benchmark_items
from starloom.llm.language import filter_by_language, train_language_model
from starloom.llm.mixing import compute_sampling_rates, resample_documents
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.personal_data import detect_pii_spans, redact
from starloom.llm.queries import load_multilingual_vocabulary, read_table
from starloom.sources.scratch import ScratchSpace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labeled languages.

    Null texts, texts without letters and texts tied between two languages are dropped. A null `lang` only excludes
    the row from training; if all labels are null, the result is empty. Duplicate rows get the same outcome.
    """
    return filter_by_language(
        docs, train_language_model(docs, load_multilingual_vocabulary())
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Duplicate rows are kept once, and empty texts are duplicates of each other. Rows with a null id or text are all
    treated as distinct.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the `benchmark` table.

    Matching uses only the text, so duplicate rows get the same outcome. Null and empty texts are kept, and null and
    empty benchmark items match nothing.
    """
    return drop_contaminated(
        docs, split_benchmark_items(read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`.

    All rows are kept, including duplicates. A null text stays null and gets a null `n_chars`.
    """
    return redact(docs, detect_pii_spans(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size.

    Null is treated as its own source, null and empty texts have size 0, and duplicate rows are sampled identically.
    The `copy` and `shuffle_key` columns are added or replaced.
    """
    return resample_documents(docs, compute_sampling_rates(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each checkpoint is deleted once the next stage finishes."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for name, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = ScratchSpace(spark)
        stage(spark, docs, sf_dir).write.parquet(checkpoint.folder / f"{name}.parquet")
        docs = read_table(spark, checkpoint.folder.location, name)
        if previous_checkpoint:
            previous_checkpoint.discard()
    return docs

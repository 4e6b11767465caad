"""Apply the operators to a corpus directory of Parquet tables: `documents`, `benchmark`, `embeddings` and `pages`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import find_leaks, split_benchmark_items
from starloom.llm.embeddings import link_embeddings
from starloom.llm.language import identify_language, train_language_model
from starloom.llm.mixing import compute_sampling_rates, resample_documents
from starloom.llm.near_duplicates import cluster_near_duplicates
from starloom.llm.personal_data import RULE, SEED_KINDS, detect_pii_spans, with_spans
from starloom.llm.pieces import Vocabulary
from starloom.llm.scoring import score_documents, train_masked_model
from starloom.llm.warc import archive_pages, deduplicate_archives, read_captures
from starloom.sources.folders import TemporaryFolder, escape_glob
from starloom.sources.scratch import get_checkpoint_dir

MULTILINGUAL_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# DuckDB reference query for `archived_pages`. The tests check that both return the same result.
ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
             if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{root}/{table}.parquet"))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the public multilingual vocabulary from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` env var."""
    return Vocabulary.from_rank_file(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCABULARY_FILE
        )
    )


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Report counts and a digest of each document's validated PII matches, plus all its spans as `kind:start:end`."""

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, root, "documents").select("doc_id", "text")
    validated_spans = F.filter("spans", lambda span: span["origin"] == RULE)
    return with_spans(documents, detect_pii_spans(documents)).select(
        "doc_id",
        *map(count_matches, SEED_KINDS),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size(validated_spans)).cast("long").alias("n_discovered"),
    )


def pseudo_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score each document by how well a masked language model trained on the whole corpus predicts its words."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return score_documents(documents, train_masked_model(documents)).drop("text")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Report whether each document leaks benchmark items, how many, and the match scores for its worst leak."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    leak_results = find_leaks(
        documents, split_benchmark_items(read_table(spark, root, "benchmark"))
    )
    worst_leak_columns = (
        F.get("leaks", 0)[name].alias(name)
        for name in ("item_id", "bm25", "question_overlap", "answer_overlap")
    )
    leak_count = F.size("leaks")
    return leak_results.select(
        "doc_id",
        (leak_count > 0).alias("contaminated"),
        leak_count.alias("leaked_items"),
        *worst_leak_columns,
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size."""
    documents = read_table(spark, root, "documents")
    return resample_documents(documents, compute_sampling_rates(documents))


def language_predictions(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    model = train_language_model(
        documents.where("NOT held_out"), load_multilingual_vocabulary(tokenizer_dir)
    )
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return cluster_near_duplicates(read_table(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Return each vector's edges with cosine similarity >= 0.9, its connected component, and whether it is kept."""
    return link_embeddings(read_table(spark, root, "embeddings"))


def archived_pages(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, deduplicate the archives into `output_dir`, and read them back to report on each page.

    If `output_dir` is not given, the archives are temporary and are deleted once they have been read.
    """
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    try:
        output_dir = output_dir or temp_dir / "deduplicated"
        archive_pages(read_table(spark, root, "pages"), temp_dir / "crawl")
        deduplicate_archives(spark, temp_dir / "crawl", output_dir)
        captures = read_captures(spark, output_dir)
    finally:
        temp_dir.discard()
    refers_to = F.col("original.page_id").alias("refers_to")
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )

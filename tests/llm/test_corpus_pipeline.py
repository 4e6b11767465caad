"""All documents in these tests, including the email address in one of them, are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from starloom.sources.scratch import materialize
from tests.llm.prose import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    apply_random_edits,
    generate_sentence,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_sentence(rng, 30)
    pq.write_table(
        pa.table([[1, 2], [benchmark_text, None]], BENCHMARK_SCHEMA),
        tmp_path / "benchmark.parquet",
    )
    valid_rows = [
        (n, generate_sentence(rng, 200, lang), lang, f"site {n % 2}")
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    valid_rows += [
        (30, generate_sentence(rng, 50_000), None, None),
        (None, generate_sentence(rng, 50)),
    ]
    valid_rows += [
        (31, f"{generate_sentence(rng, 50)} ann@example.org", "north", "site 0")
    ]
    dropped_by_stage = {
        "language_id": [
            (40, None, "north"),
            (41, "", "north"),
            (42, "12 34"),
            (43, "καλημέρα κόσμε"),
        ],
        "near_dedup": [
            valid_rows[0],
            (50, *valid_rows[1][1:]),
            (51, apply_random_edits(rng, valid_rows[2][1], 1)),
        ],
        "decontamination": [
            (
                60,
                f"{generate_sentence(rng, 99)} {benchmark_text} {generate_sentence(rng, 99)}",
                "north",
            )
        ],
    }
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*valid_rows, *(row for rows in dropped_by_stage.values() for row in rows)],
        )
    ).drop("_hash")
    input_dtypes = docs_df.dtypes
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        dropped_by_stage.pop(name, None)
        expected_ids = [
            row[0] for rows in (valid_rows, *dropped_by_stage.values()) for row in rows
        ]
        assert sorted(docs_df.toArrow()["doc_id"].to_pylist(), key=str) == sorted(
            expected_ids, key=str
        )
        assert docs_df.dtypes == input_dtypes

    redacted = docs_df.where("doc_id = 31").first()
    assert redacted.text.endswith(" <EMAIL>") and redacted.n_chars == len(redacted.text)
    mixture_df = mix_stage(spark, docs_df, str(tmp_path))
    assert not mixture_df.where("copy > 0").isEmpty()
    assert mixture_df.drop("copy", "shuffle_key").subtract(docs_df).isEmpty()


def test_empty_corpus(spark, tmp_path):
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(BENCHMARK_SCHEMA.empty_table(), tmp_path / "benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Synthetic text generators and naive reference implementations for testing the text operators."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SYLLABLES = {
    "north": "th ing sh wh ed ou er an st ly".split(),
    "south": "ción ñ os ado que ra ll ie mi co".split(),
    "west": "eau è oi eux ch tre ç ai on vi".split(),
}

# Column names that the operators use internally, plus one that looks like a nested field.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "digest",
        "draw",
        "rate",
        "copies",
        "first",
        "node",
        "partner",
        "label",
        "bucket",
        "load",
        "vector",
    ),
    *(
        "found",
        "bytes",
        "kind",
        "value",
        "count",
        "part",
        "words",
        "lowered",
        "payload",
        "_hash",
        "odd.name",
    ),
)


def generate_sentence(rng: Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"typo{rng.randrange(10**9)}"
    return " ".join(tokens)


def create_dataframe(spark, schema: pa.Schema, rows):
    """Create a DataFrame with three partitions, padding missing trailing columns with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark, rows):
    return create_dataframe(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def words(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def similarity(left: str, right: str, shingle_size: int = 5) -> float:
    def count_shingles(tokens):
        return Counter(
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        )

    left = count_shingles(words(left))
    right = count_shingles(words(right))
    return (left & right).total() / max((left | right).total(), 1)


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels

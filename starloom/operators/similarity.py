"""Exact similarity self-join for texts at edit distance one or two, without comparing all pairs.

Each text is split into `SEGMENTS` segments. Two edits affect at most two of them, so a similar text contains
all other segments unchanged, around two gaps that may differ in length. Each choice of gaps gives a signature,
and only texts that share a signature are compared. This extends the partition scheme of Li et al. (VLDB 2012).

Texts generated from one template can still produce a hot signature. The text in the gaps must itself be within
two edits, so a hot signature is refined by every way of deleting up to two characters from that text.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.tasks import spread
from starloom.sources.scratch import materialize

MAX_EDITS = 2
SEGMENTS = 5
HOT_SIGNATURE_THRESHOLD = 200

# Possible length changes of the two gaps, in characters, in a text of equal or greater length.
_GAP_LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2))


def find_similar_texts(
    df: DataFrame, text_col: str, hot_threshold: int = HOT_SIGNATURE_THRESHOLD
) -> DataFrame:
    """Return each pair of distinct texts within two edits once, as `text_a`, `text_b` and their `distance`.

    Signatures shared by more than `hot_threshold` texts are refined. This affects performance but not the result.
    """
    texts_df = spread(
        df.select(F.col(text_col).alias("text")).distinct(), F.xxhash64("text")
    )
    shorter_df = _generate_signatures(texts_df, _GAP_LENGTH_DELTAS[:1])
    longer_df = _generate_signatures(texts_df, _GAP_LENGTH_DELTAS)
    hot_signatures_df = materialize(
        shorter_df.groupBy("signature").count().where(F.col("count") > hot_threshold)
    )
    # Force a sort-merge join: Spark's size estimate ignores the many signatures per text and could trigger a broadcast.
    shorter_df = (
        _refine_hot_signatures(shorter_df, hot_signatures_df)
        .withColumnRenamed("text", "text_a")
        .hint("merge")
    )
    longer_df = _refine_hot_signatures(longer_df, hot_signatures_df).withColumnRenamed(
        "text", "text_b"
    )
    is_ordered_pair = (F.length("text_a") < F.length("text_b")) | (
        F.col("text_a") < F.col("text_b")
    )
    return (
        lookup(longer_df, shorter_df, "signature", "inner", is_ordered_pair)
        .select(
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", MAX_EDITS).alias("distance"),
        )
        .where("distance > 0")
        .distinct()
    )


def _generate_signatures(
    texts_df: DataFrame, gap_deltas: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Return the `signature` and gap text (`in_gaps`) for each text, pair of gaps and pair of length deltas."""
    gap_structs_sql = ", ".join(
        f"struct({first_gap}, {second_gap}, {deltas[0]}, {deltas[1]})"
        for first_gap, second_gap in combinations(range(SEGMENTS), 2)
        for deltas in gap_deltas
    )
    exploded_df = texts_df.selectExpr(
        "text", f"inline(array({gap_structs_sql})) AS (gap_1, gap_2, grown_1, grown_2)"
    )
    first_delta = F.col("grown_1")
    total_delta = F.col("grown_1") + F.col("grown_2")
    base_length = F.length("text") - total_delta

    def get_segment_start(segment: Column) -> Column:
        return (segment * base_length / SEGMENTS).cast("int")

    boundaries = {
        "cut_0": F.lit(0),
        "cut_1": get_segment_start(F.col("gap_1")),
        "cut_2": get_segment_start(F.col("gap_1") + 1) + first_delta,
        "cut_3": get_segment_start(F.col("gap_2")) + first_delta,
        "cut_4": get_segment_start(F.col("gap_2") + 1) + total_delta,
        "cut_5": F.length("text"),
    }
    prefix, gap_1, middle, gap_2, suffix = (
        F.substring("text", F.col(start) + 1, F.col(end) - F.col(start))
        for start, end in pairwise(boundaries)
    )
    return (
        exploded_df.withColumns(boundaries)
        .where("cut_1 <= cut_2 AND cut_3 <= cut_4 AND grown_1 + grown_2 <= cut_5")
        .select(
            "text",
            F.xxhash64(base_length, "gap_1", "gap_2", prefix, middle, suffix).alias(
                "signature"
            ),
            F.concat(gap_1, gap_2).alias("in_gaps"),
        )
    )


def _refine_hot_signatures(
    signatures_df: DataFrame, hot_signatures_df: DataFrame
) -> DataFrame:
    """Replace each hot signature with one signature per deletion of up to two characters from the gap text."""
    variants_df = lookup(signatures_df, hot_signatures_df, "signature").select(
        "text",
        "signature",
        F.when(F.col("count").isNotNull(), F.col("in_gaps"))
        .otherwise("")
        .alias("rest"),
    )
    # Position 0 deletes nothing, and the second deletion is always to the left of the first.
    position = F.col("place")
    for max_position in (F.length("rest"), F.greatest(position - 1, F.lit(0))):
        variants_df = variants_df.select(
            "text",
            "signature",
            "rest",
            F.explode(F.sequence(F.lit(0), max_position)).alias("place"),
        )
        variants_df = variants_df.withColumn(
            "rest",
            F.concat(F.left("rest", position - 1), F.substr("rest", position + 1)),
        )
    return variants_df.select(
        "text", F.xxhash64("signature", "rest").alias("signature")
    )

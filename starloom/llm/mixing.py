"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document is replicated a
Poisson-distributed number of times, with that rate as the mean. The random draw is derived from a hash of the document,
so task retries are deterministic and no source, however large, has to be ranked or collected.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import record, sum_or_zero
from starloom.operators.joins import lookup
from starloom.operators.tasks import spread
from starloom.sources.scratch import ScratchSpace

# When a source's sampling rate exceeds this value, its copies are distributed across tasks in chunks of this size.
COPIES_PER_CHUNK = 64


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    scale: float = 1.0,
) -> DataFrame:
    """Return the `size` (characters of `text`), `target_share` of the mixture and sampling `rate` for each `source`.

    `weights` need not sum to 1. Unlisted sources get zero weight, and the weight of a source with no text is
    redistributed to the others. By default, a source's weight is its size raised to `exponent`: 1 preserves the
    original proportions and 0 makes them uniform. The mixture is `scale` times the size of the corpus. Null is treated
    as a regular source.
    """
    if not all(0 <= value < math.inf for value in (scale, *(weights or {}).values())):
        raise ValueError("The weights and the scale must be finite and not negative.")
    size = F.col("size")
    weight = F.pow(size, exponent)
    if weights is not None:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    sources = documents.groupBy("source").agg(
        sum_or_zero(F.length("text")).alias("size")
    )
    sources = sources.withColumn("weight", F.when(size > 0, weight).otherwise(0.0))
    stored = ScratchSpace(documents.sparkSession).write(
        sources, {name: sum_or_zero(name) for name in ("size", "weight")}
    )

    share = F.col("weight") / (stored.figures["weight"] or 1)
    rate = F.coalesce(
        F.try_divide(share * (scale * stored.figures["size"]), size), F.lit(0.0)
    )
    return stored.read(documents.sparkSession).select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def resample_documents(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Resample each row at the `rate` of its `source` and return all copies in a random order determined by `seed`.

    Adds or replaces `copy`, a zero-based index, and `shuffle_key`, the sort key of the result. The random draw depends
    on `doc_id` and `text`, both nullable, so duplicate rows get the same number of copies. Empty texts are sampled
    normally. Sources without a rate are dropped, and empty input produces empty output.
    """
    # Wrap the join key in a struct to make the join null-safe, so the null source matches its rate.
    spark = documents.sparkSession
    source_key = F.struct("source").alias("source")
    positive_rates = rates.where("rate > 0").select(source_key, "rate")
    positive_rates = ScratchSpace(spark).write(
        positive_rates,
        split_by=F.when(F.col("rate") > COPIES_PER_CHUNK, "many").otherwise("few"),
    )
    rows = documents.drop("copy", "shuffle_key").select(
        source_key,
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.struct("*").alias("row"),
    )
    num_copies = poisson_quantile(
        (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52, F.col("rate")
    )
    low_rate_rows, high_rate_rows = (
        lookup(
            rows, positive_rates.parts(partition).read(spark), "source", "inner"
        ).select("row", "draw", num_copies.alias("copies"))
        for partition in ("few", "many")
    )
    chunks = spread(
        high_rate_rows.withColumn(
            "first", _explode_range(F.col("copies"), F.lit(0), COPIES_PER_CHUNK)
        ),
        "draw",
        "first",
    )
    chunk_end = F.least("copies", F.col("first") + COPIES_PER_CHUNK)
    copies = low_rate_rows.select(
        "row", "draw", _explode_range(F.col("copies"), F.lit(0)).alias("copy")
    )
    copies = copies.union(
        chunks.select("row", "draw", _explode_range(chunk_end, F.col("first")))
    )
    return copies.select(
        "row.*", "copy", F.xxhash64("draw", "copy").alias("shuffle_key")
    ).orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches `probability`. `mean` must be positive.

    Terms are computed in log space to avoid underflow for large means. The truncated tail is too small to affect the
    CDF at double precision.
    """

    def add_term(acc: Column, next_count: Column) -> Column:
        cumulative = acc["cumulative"] + F.exp(acc["log_term"])
        count = F.when(cumulative < probability, next_count).otherwise(acc["count"])
        return record(
            log_term=acc["log_term"] + F.log(mean / next_count),
            cumulative=cumulative,
            count=count,
        )

    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 10))
    return F.aggregate(
        counts,
        record(log_term=-mean, cumulative=0.0, count=F.lit(0).cast("long")),
        add_term,
    )["count"]


def _explode_range(end: Column, start: Column, step: int = 1) -> Column:
    return F.explode(F.when(start < end, F.sequence(start, end - 1, F.lit(step))))

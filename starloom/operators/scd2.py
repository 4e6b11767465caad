"""Type 2 slowly changing dimensions (SCD2).

A batch supplies candidates: distinct combinations of a natural key and its non-null attributes. A current
version expires if any candidate with its natural key differs from it. Every candidate that matches no
remaining current version is then inserted. Conflicting candidates therefore all become current, and members
absent from the batch are unchanged. A null natural key expires nothing and is inserted on every load.

Versions and candidates are never compared pairwise. At least one of any two candidates differs from a given
version, so a version stays current only if its key has exactly one candidate and that candidate matches it.
One aggregated row per natural key is enough to decide this, regardless of how many variants the key has.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.keys import KeyGenerator, interleaved_keys
from starloom.schema import END, OPEN_END_DATE, START

CHANGE_TYPE_COLUMN = "_change"
EXPIRED, INSERTED = "expired", "inserted"


@dataclass(frozen=True)
class SCD2Config:
    """Column names of a dimension's surrogate key, natural key and tracked attributes."""

    key: str
    natural_key: str
    attributes: tuple[str, ...]

    @property
    def values(self) -> tuple[str, ...]:
        return (self.natural_key, *self.attributes)


def apply_batch(
    existing_df: DataFrame,
    candidates_df: DataFrame,
    config: SCD2Config,
    load_date: date,
    max_key: int,
    *,
    null_safe: bool = False,
    single_current: bool = False,
    new_keys: KeyGenerator = interleaved_keys,
) -> DataFrame:
    """Apply one batch and return the versions, with expired and inserted ones marked in `CHANGE_TYPE_COLUMN`.

    `existing_df` may omit expired versions. New surrogate keys are greater than `max_key`. With `null_safe`, a
    candidate with a null natural key is not inserted if it matches a current version. With `single_current`,
    only the latest of duplicate current versions stays current.
    """
    natural_key = config.natural_key
    value_cols = config.values
    # Struct comparison treats null fields as equal, which `null_safe` relies on.
    values_struct = F.struct(*value_cols).alias("_values")
    current_df = (
        existing_df.where("is_current")
        .groupBy(values_struct)
        .agg(F.max(config.key).alias("_newest"))
    )
    candidate_summary_df = candidates_df.groupBy(natural_key).agg(
        F.count("*").alias("_offers"), F.first(values_struct).alias("_offer")
    )

    joined_df = lookup(existing_df, candidate_summary_df, natural_key)
    is_unchanged = (F.col("_offers") == 1) & (F.col("_offer") == values_struct)
    if single_current:
        joined_df = lookup(joined_df.select("*", values_struct), current_df, "_values")
        is_unchanged &= F.col(config.key) == F.col("_newest")
    should_expire = F.col("is_current") & F.col("_offers").isNotNull() & ~is_unchanged
    updated_df = _expire_versions(
        joined_df, F.when(should_expire, F.lit(load_date))
    ).select(*existing_df.columns, CHANGE_TYPE_COLUMN)

    # Join candidates on all value columns to avoid skew from members with many variants.
    single_candidates_df = candidate_summary_df.where(
        (F.col("_offers") == 1) & F.isnotnull(natural_key)
    ).select(F.col("_offer").alias("_values"))
    still_current_df = current_df.join(single_candidates_df, "_values", "semi")
    if null_safe:
        still_current_df = still_current_df.union(
            current_df.where(F.isnull(f"_values.{natural_key}"))
        )
    new_df = candidates_df.select(*value_cols, values_struct).join(
        still_current_df, "_values", "anti"
    )
    inserts_df = new_keys(new_df.select(*value_cols), value_cols, config.key, max_key)
    return updated_df.unionByName(with_scd2_columns(inserts_df, F.lit(load_date)))


def replay_batches(
    existing_df: DataFrame, candidates_df: DataFrame, config: SCD2Config, max_key: int
) -> DataFrame:
    """Apply the candidates in `load_date` order and return the resulting versions.

    Equivalent to calling `apply_batch` once per date, but runs in a single pass. After a batch, a member's
    current versions are exactly its candidates, so a candidate extends a version if it is the member's only
    candidate and was also in the member's previous batch. Existing versions count as a batch with a null date.
    Every window partition holds at most one row per batch.
    """
    natural_key = config.natural_key
    value_cols = config.values
    current_df = existing_df.where("is_current").select(*value_cols).distinct()
    combined_df = candidates_df.select(*value_cols, "load_date").unionByName(
        current_df, allowMissingColumns=True
    )
    combined_df = combined_df.withColumn("_batch", F.struct("load_date"))

    member_window = Window.partitionBy(natural_key).orderBy("_batch")
    batches_df = combined_df.groupBy(natural_key, "_batch").count()
    batches_df = batches_df.withColumns(
        {
            "_previous": F.lag("_batch").over(member_window),
            "_next": F.lead("_batch.load_date").over(member_window),
        }
    )
    values_window = Window.partitionBy(*value_cols)
    extends_version = (F.col("count") == 1) & (
        F.lag("_batch").over(values_window.orderBy("_batch")) == F.col("_previous")
    )
    latest_first_window = values_window.orderBy(F.desc("_batch"))
    periods_df = (
        lookup(combined_df, batches_df, [natural_key, "_batch"])
        .withColumn("_continues", extends_version.eqNullSafe(True))
        .withColumn(
            "_end",
            F.when(
                ~F.lag("_continues", 1, False).over(latest_first_window), F.col("_next")
            ),
        )
        .withColumn("_end", F.min("_end").over(latest_first_window))
        .where(~F.col("_continues"))
        .select(*value_cols, "_batch.load_date", "_end")
    )

    joined_df = lookup(existing_df, periods_df.where("load_date IS NULL"), value_cols)
    updated_df = _expire_versions(
        joined_df, F.when(F.col("is_current"), F.col("_end"))
    ).select(*existing_df.columns, CHANGE_TYPE_COLUMN)
    new_df = periods_df.where("load_date IS NOT NULL")
    inserts_df = interleaved_keys(
        new_df, [*value_cols, "load_date"], config.key, max_key
    )
    return updated_df.unionByName(
        with_scd2_columns(inserts_df, F.col("load_date"), F.col("_end")).select(
            *updated_df.columns
        )
    )


def with_scd2_columns(
    df: DataFrame, start_date: Column, end_date: Column | None = None
) -> DataFrame:
    """Add the SCD2 validity columns and mark the rows as inserted. Rows without an `end_date` are current."""
    end_date = F.lit(end_date)
    validity_cols = {
        START: start_date,
        END: F.coalesce(end_date, F.lit(OPEN_END_DATE)),
        "is_current": end_date.isNull(),
    }
    return df.withColumns({**validity_cols, CHANGE_TYPE_COLUMN: F.lit(INSERTED)})


def _expire_versions(versions_df: DataFrame, expiry_date: Column) -> DataFrame:
    """Expire the versions whose `expiry_date` is not null."""
    validity_cols = {
        END: F.coalesce(expiry_date, END),
        "is_current": F.col("is_current") & expiry_date.isNull(),
    }
    return versions_df.withColumns(
        {**validity_cols, CHANGE_TYPE_COLUMN: F.when(expiry_date.isNotNull(), EXPIRED)}
    )

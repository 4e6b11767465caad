"""Bloom filters that exclude non-matching rows from a join's shuffle.

A filter is a table of bit masks built from key hashes. It allows false positives but no false negatives.
It has at most `WORDS` rows of 16 bytes, so it can be broadcast; more keys only raise the false positive rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup

WORDS = 1 << 20


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a Bloom filter on the composite key of all columns, including nulls."""
    return _build_bloom_filter_from_hashes(keys_df, F.xxhash64(*keys_df.columns))


def build_duplicate_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a Bloom filter of the keys that occur more than once. Only key hashes are shuffled."""
    hash_counts_df = keys_df.groupBy(
        F.xxhash64(*keys_df.columns).alias("hashed")
    ).count()
    return _build_bloom_filter_from_hashes(
        hash_counts_df.where("count > 1"), F.col("hashed")
    )


def with_bloom_match(
    rows: DataFrame,
    name: str,
    bloom_filter_df: DataFrame,
    key_cols: Sequence[Column | str],
) -> DataFrame:
    """Flag the rows that match the Bloom filter. `key_cols` must have the same types and order as its keys."""
    word_index, mask = _bloom_word_and_mask(F.xxhash64(*key_cols))
    joined_df = rows.join(
        F.broadcast(bloom_filter_df.toDF("_word", "_bits")),
        word_index == F.col("_word"),
        "left",
    )
    return joined_df.withColumn(
        name, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that may match `keys_df` on its columns, without shuffling `rows`."""
    return (
        with_bloom_match(rows, "_passes", build_bloom_filter(keys_df), keys_df.columns)
        .where("_passes")
        .drop("_passes")
    )


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run an exact semi join against distinct keys, shuffling little more than the matching rows."""
    return lookup(apply_bloom_filter(rows, keys_df), keys_df, keys_df.columns, "semi")


def bloom_anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run an exact anti join against distinct keys. Reads `rows` twice and shuffles little more than it drops."""
    flagged_df = with_bloom_match(
        rows, "_passes", build_bloom_filter(keys_df), keys_df.columns
    )
    false_positives_df = lookup(
        flagged_df.where("_passes"), keys_df, keys_df.columns, "anti"
    )
    return (
        flagged_df.where("NOT _passes").unionByName(false_positives_df).drop("_passes")
    )


def _build_bloom_filter_from_hashes(rows: DataFrame, key_hash: Column) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(key_hash)
    return rows.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Map a hash to a word index and a mask with up to three bits set."""
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return F.pmod(key_hash, F.lit(WORDS)), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )

"""Filter documents by a set of integer ids while shuffling as little text as possible.

The set is stored as a bitmap with one 64-bit row per block of 64 ids. For dense ids this is up to 64 times smaller
than a list, so much larger sets fit under Spark's broadcast threshold. Above it, Spark falls back to a shuffle join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace


class IdSet:
    """A bitmap set of the ids in a single-column DataFrame. Null is never a member."""

    def __init__(self, ids: DataFrame, scratch: ScratchSpace):
        blocks = (
            ids.toDF("id")
            .dropna()
            .groupBy(_block("id"))
            .agg(F.bit_or(_bit_mask("id")).alias("id_bits"))
        )
        stored = scratch.write(blocks, {"blocks": F.count("*")})
        self._blocks = stored.read(ids.sparkSession).where(
            F.lit(stored.figures["blocks"] > 0)
        )

    def select(self, df: DataFrame, column: str) -> DataFrame:
        return self._join(df, column, "semi")

    def reject(self, df: DataFrame, column: str) -> DataFrame:
        return self._join(df, column, "anti")

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        is_member = F.col("id_bits").bitwiseAND(_bit_mask(column)) != 0
        return lookup(
            df.select("*", _block(column)), self._blocks, "id_block", how, is_member
        ).drop("id_block")


def _block(column: str) -> Column:
    return F.shiftright(F.col(column).cast("long"), 6).alias("id_block")


def _bit_mask(column: str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(column).bitwiseAND(63).cast("int")
    )

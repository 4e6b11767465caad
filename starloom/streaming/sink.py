"""Exactly-once delivery of a stream's micro-batches to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import TABLES
from starloom.sources.folders import escape_glob
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    every: interval at which to poll for new files until stopped, such as "1 minute". If unset, the query
        processes all available data and stops; the next run resumes from the checkpoint.
    files_per_batch: maximum number of files per micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None

    @property
    def options(self) -> dict[str, object]:
        """File source options. Overrides `maxFileAge`, whose default skips files a week older than the newest."""
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return {"maxFileAge": "36500d", **rate_limit}


AVAILABLE_NOW = Pace()


def read_table_stream(
    spark: SparkSession,
    root: str,
    table: str,
    pace: Pace,
    *,
    with_appends: bool = False,
) -> DataFrame:
    """Read the Parquet file or directory `<root>/<table>.parquet` as a stream, using the table's declared schema.

    `with_appends` also reads files that warehouse jobs write to the table. Rows they rewrite are emitted again.
    """
    paths = f"{table}.parquet,data/{table}/*" if with_appends else f"{table}.parquet"
    # The file source treats a plain path as a directory. Braces make it a glob, which can also match a single file.
    pattern = f"{escape_glob(str(root))}/{{{paths}}}"
    return (
        spark.readStream.schema(TABLES[table]).options(**pace.options).parquet(pattern)
    )


def run_foreach_batch(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Warehouse, DataFrame], None],
    pace: Pace,
) -> DataFrame:
    """Update `table` by passing each micro-batch to `batch_handler`, and return the table when the stream ends.

    The handler's writes are committed atomically with the batch id. Spark may replay the last micro-batch
    after a restart, so the stored id is used to skip batches that were already committed.
    """
    checkpoint = f"_streams/{table}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.note(checkpoint, -1):
            # Force evaluation: a stateful query only saves its state if the micro-batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.transaction():
            batch_handler(warehouse, batch)
            warehouse.set_note(checkpoint, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=warehouse.root / checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse.read(table)

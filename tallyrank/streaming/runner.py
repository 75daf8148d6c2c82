"""Helpers to start streaming queries with exactly-once sinks and await their termination."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyrank.sources.scratch import scratch_scope
from tallyrank.sources.versions import VersionedTable


def start_parquet_append(
    stream: DataFrame, path: str, interval: str | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark readers see only committed micro-batches."""
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    return _start_query(writer.option("path", path), path, interval)


def start_batch_commits(
    stream: DataFrame,
    table: VersionedTable,
    commit: Callable[[str, DataFrame], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``commit(label, batch_df)`` to add one run to ``table`` per micro-batch.

    After a crash, Spark replays the last micro-batch, which may already be committed. Batches
    whose label already exists are not committed again, so replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.find(label):
            # A streaming aggregation saves its state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(table.spark):
                commit(label, batch_df)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(writer, table.root, interval)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{path}/_checkpoint")
        .start()
    )

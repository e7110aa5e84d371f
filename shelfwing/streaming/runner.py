"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwing.sources.versioned import KeyedTable, LogTable

# Every batch adds a directory to a table, and readers must open them all, so tables are compacted periodically.
BATCHES_PER_COMPACTION = 50


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None = None,
    output_mode: str = "append",
    compact: Sequence[KeyedTable | LogTable] = (),
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its 1-based batch number.

    A restart may replay the last batch. With a trigger ``interval`` such as ``"1 minute"``, the query
    runs until stopped. Without one, it processes the available data and terminates, which suits
    scheduled runs. ``compact`` lists the tables written by ``batch_handler``, for periodic compaction.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch_handler(batch, batch_id + 1)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in compact:
                table.compact()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()

"""Run a streaming query, either until all available input is processed or indefinitely."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.storage import files
from duebook.storage.tables import store

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        poll_seconds: Interval at which to poll for new files until stopped. By default the query
            stops after processing the available input, and the next run resumes from there.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None

    @property
    def trigger(self) -> dict[str, bool | str]:
        if self.poll_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.poll_seconds} seconds"}


CATCH_UP = Pace()


def run_stream(
    stream_df: DataFrame, on_batch: BatchHandler, stream_dir: str, pace: Pace
) -> None:
    """Pass each micro-batch to `on_batch`, resuming from the checkpoint in `stream_dir`."""
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", files.join(stream_dir, "checkpoint"))
        .trigger(**pace.trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_aggregation(
    stream_df: DataFrame, on_batch: BatchHandler, stream_dir: str, pace: Pace
) -> None:
    """Like `run_stream`, but for the updated groups of a stateful aggregation.

    Spark commits state only when a batch is fully consumed. Each batch is therefore materialised
    first, in case `on_batch` skips a replayed batch or a join short-circuits without consuming it.
    """

    def materialise_and_process(batch_df: DataFrame, batch_id: int) -> None:
        on_batch(store(batch_df, files.join(stream_dir, "latest_batch")), batch_id)

    run_stream(stream_df, materialise_and_process, stream_dir, pace)

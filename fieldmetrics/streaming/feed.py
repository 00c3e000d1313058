"""Base class for micro-batch sinks."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class MicroBatchSink(ABC):
    """A ``foreachBatch`` sink that stores its tables and checkpoint in one directory.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Sinks write
    idempotently, which gives exactly-once results.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at an interval like ``1 minute``, or else stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the output table."""
        self.start(stream_df, trigger_interval).awaitTermination()
        return self.read()

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

"""Base class for streaming jobs: output directory, checkpointing and idempotent micro-batches."""

import time
from abc import ABC, abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from nightporter.plans.detection import Detection
from nightporter.sources.scratch import materialize, temporary_results
from nightporter.sources.tables import TableLayout, Table


class LiveJob(ABC):
    """A streaming query that stores its checkpoint and tables under one directory.

    The job polls its feeds and processes the available data in micro-batches of bounded size. After
    an interruption, Spark retries the last micro-batch with the same rows and batch ID, so
    :meth:`apply` must be idempotent and complete any partial writes. Static tables are reloaded on
    every poll, so changes to them take effect without a restart.
    """

    feeds: tuple[str, ...] = ("audit_log",)
    output_mode = "append"

    def __init__(self, detection: Detection, folder: str) -> None:
        self.detection = detection
        self.inputs = detection.inputs
        self.settings = detection.settings
        self.folder = folder

    def table(self, name: str, layout: TableLayout) -> Table:
        return Table(self.inputs.spark, f"{self.folder}/{name}", layout)

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame that :meth:`apply` processes."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def catch_up(self) -> None:
        """Poll once: process all available data, then stop."""
        (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def follow(
        self,
        allowed_lateness: timedelta | None = None,
        poll_interval: timedelta = timedelta(minutes=1),
    ):
        """Poll until stopped. ``allowed_lateness`` is how long a record may take to reach the feed.

        If it is set, the system clock advances the job while the feed is idle.
        """
        while True:
            if allowed_lateness is not None:
                self.tick(datetime.now() - allowed_lateness)
            self.catch_up()
            time.sleep(poll_interval.total_seconds())

    def tick(self, watermark: datetime) -> None:
        """Tell the next poll that all records collected before ``watermark`` are in the feed."""

    def close(self) -> None:
        """Tell the next poll that the feeds have ended."""
        self.tick(datetime.max)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Move the batch to the job's own session, since the streaming session may have AQE off.
        with temporary_results(self.inputs.spark):
            batch_df = materialize(batch_df, self.inputs.spark)
            if not batch_df.isEmpty():
                self.apply(batch_df, batch_id)

"""Helpers for running streaming queries in micro-batches."""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from footfall.sources import scratch


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch. A batch replayed after a restart has the same id and rows."""

    stream: str
    number: int


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    By default the query processes the available files and returns. With ``every``, such as
    ``"5 minutes"``, it polls for new files at that interval until it is stopped. A live table
    compacts its pending changes every ``fold_every`` batches.
    """

    progress: str
    every: str | None = None
    fold_every: int = 24

    def repeat(
        self, spark: SparkSession, run_once: Callable[["StreamRun"], None]
    ) -> None:
        """Call ``run_once`` once or at each interval, for jobs that need per-trigger setup."""
        run_once(replace(self, every=None))
        while self.every:
            time.sleep(
                spark.sql(f"SELECT INTERVAL {self.every}").first()[0].total_seconds()
            )
            run_once(replace(self, every=None))

    def write(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )
        query.awaitTermination()

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, BatchId], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` for each micro-batch. An uncommitted batch is replayed on restart."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch.cleaned_up():
                handler(batch_df, BatchId(query_id, batch_number))

        self.write(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

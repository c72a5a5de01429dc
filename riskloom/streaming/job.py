"""Base class for streaming jobs: a file source, checkpointing and replay of stored data."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from riskloom.sources import files
from riskloom.sources.outputs import OutputPublisher

REPLAY_BATCHES = 3
BYTES_PER_BATCH = 64 << 30


class StreamJob(ABC):
    """Processes every file that lands in ``inbox`` exactly once, across restarts.

    Spark retries an interrupted micro-batch with the same batch id, so ``process`` must be
    idempotent: it has to tag its writes so that tables skip those already committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str):
        self.spark = spark
        self.inbox = inbox
        self.outputs = OutputPublisher(spark, out_dir)

    @abstractmethod
    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Build the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch_df: DataFrame, number: int) -> None:
        """Apply a micro-batch to the job's tables. ``number`` is Spark's batch id."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or, if unset, ``availableNow``."""
        # By default Spark ignores files more than a week older than the newest one.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=BYTES_PER_BATCH,
            maxFileAge="36500d",
        )
        return (
            self.stream(reader)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_whole)
            .option(
                "checkpointLocation",
                self.outputs.path(f"progress/{type(self).__name__}"),
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def deliver(self, df: DataFrame, name: str) -> None:
        """Write ``df`` to the inbox unless a delivery with that name already exists."""
        files.write_if_absent(
            self.spark, f"{self.inbox}/{name}", partial(self.write_files, df)
        )

    def write_files(self, rows: DataFrame, directory: str) -> None:
        """Write rows in the stream's source file format."""
        rows.write.parquet(directory)

    def replay(self, df: DataFrame, arrival_expr: str) -> None:
        """Backfill from a stored table in ``REPLAY_BATCHES`` deliveries, running the query for each.

        ``arrival_expr`` is an integer SQL expression; rows with the same value arrive together.
        """
        for batch_index in range(REPLAY_BATCHES):
            batch_df = df.filter(
                f"pmod({arrival_expr}, {REPLAY_BATCHES}) = {batch_index}"
            )
            self.deliver(batch_df, f"replay-{batch_index}")
            self.catch_up()

    def _process_whole(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only for a fully consumed batch, so materialize it even if writes are skipped.
        batch_df.persist().count()
        try:
            self.process(batch_df, batch_id)
        finally:
            batch_df.unpersist()

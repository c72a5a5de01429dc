"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskloom.functions.sql import aggregate
from riskloom.operators.relational import union_all
from riskloom.session import resolve_output_dir, create_small_df
from riskloom.sources import deliveries
from riskloom.sources.inputs import read_input
from riskloom.streaming.job import StreamJob

# Keep each delivery in one batch. Numbered files go round-robin, so even a few span several batches.
_ARRIVAL_ORDER = "coalesce(try_cast(regexp_replace(file_name, '[^0-9]+', '') AS LONG), hash(file_name))"


class DeliveryLoader(StreamJob):
    """Appends each new file's valid lines to ``accepted`` and its invalid lines to ``quarantine``.

    Columns may be in any order. A file whose header has missing or duplicate columns is skipped
    and recorded in ``rejected_files`` along with those columns.
    """

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str):
        super().__init__(spark, inbox, out_dir)
        self.accepted = self.outputs.table("accepted")
        self.quarantine = self.outputs.table("quarantine")
        self.rejected_files = self.outputs.table("rejected_files")

    def stream(self, reader: DataStreamReader) -> DataFrame:
        return deliveries.read_lines(reader, self.inbox)

    def process(self, batch_df: DataFrame, number: int) -> None:
        layouts_df = deliveries.parse_file_layouts(batch_df)
        tag = f"batch-{number}"
        rejected_files_df = layouts_df.filter("NOT is_usable").select(
            "file_name", "lacking", "repeated", "path"
        )
        self.rejected_files.append(rejected_files_df, tag)
        validated_df = deliveries.validate_files(batch_df, layouts_df).persist()
        try:
            self.quarantine.append(deliveries.get_rejected_lines(validated_df), tag)
            self.accepted.append(deliveries.get_accepted_rows(validated_df), tag)
        finally:
            validated_df.unpersist()

    def catch_up(self) -> None:
        super().catch_up()
        if not self.accepted.exists():
            self.process(create_small_df(self.spark, (), deliveries.LINE_SCHEMA), -1)

    def write_files(self, rows: DataFrame, directory: str) -> None:
        deliveries.restore_files(rows, directory)

    def tally(self) -> DataFrame:
        """Count the accepted lines, non-blank rejected lines and distinct ids in each file."""
        accepted_df = self.accepted.read().selectExpr("file_name", "id")
        rejected_df = (
            self.quarantine.read().filter("reason <> 'blank'").select("file_name")
        )
        count_exprs = {
            "accepted": "count(id)",
            "rejected": "count_if(id IS NULL)",
            "distinct_ids": "count(DISTINCT id)",
        }
        return aggregate(
            union_all([accepted_df, rejected_df]), ["file_name"], count_exprs
        )


def load_deliveries(
    spark: SparkSession, inbox: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV files from ``inbox`` and return per-file counts across all runs."""
    loader = DeliveryLoader(spark, inbox, resolve_output_dir(spark, out_dir))
    loader.catch_up()
    return loader.tally()


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the archived deliveries through the loader and return per-file counts."""
    out_dir = resolve_output_dir(spark, out_dir)
    loader = DeliveryLoader(spark, f"{out_dir}/inbox", out_dir)
    loader.replay(read_input(spark, data_dir, "csv_lines"), _ARRIVAL_ORDER)
    return loader.tally()

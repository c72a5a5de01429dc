"""Publishing of results to a job's output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.relational import split_train_test
from riskloom.session import resolve_output_dir
from riskloom.sources.csv_files import CsvTable, publish_scores
from riskloom.sources.store import Table


class OutputPublisher:
    """Publishes named outputs, replacing their previous versions, and reads them back."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a Parquet table."""
        return self.table(name).replace(df, partition_by=partition_by).read()

    def publish_apart(self, name: str, combined_df: DataFrame) -> None:
        """Split a combined train/test DataFrame and publish ``NAME_train`` and ``NAME_test``."""
        for split_name, split_df in zip(
            ("train", "test"), split_train_test(combined_df)
        ):
            self.table(f"{name}_{split_name}").replace(split_df)

    def publish_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Publish UTF-8 CSV files with a header."""
        return CsvTable(self.spark, self.path(name)).replace(df).read()

    def publish_scores(self, name: str, scores_df: DataFrame) -> DataFrame:
        """Publish ``(id, label)`` as a score file with the header ``ID,Label``."""
        return publish_scores(scores_df, self.path(name))

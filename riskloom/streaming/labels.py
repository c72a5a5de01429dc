"""Streaming updates of each industry's weight of evidence (WoE) as labels arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskloom.features import cast_to_categorical
from riskloom.functions.sql import select_columns
from riskloom.operators.encoding import add_woe_statistics
from riskloom.operators.relational import filter_labelled
from riskloom.operators.roc import count_classes
from riskloom.session import resolve_output_dir
from riskloom.sources.inputs import get_input_schema, read_input
from riskloom.streaming.job import StreamJob


class IndustryWoeStream(StreamJob):
    """Keeps per-industry label counts in streaming state and publishes WoE every micro-batch.

    A single new label changes the class totals that every industry's WoE depends on, so the whole
    table (one row per industry) is overwritten each time.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, inbox: str, out_dir: str, records: DataFrame
    ):
        super().__init__(spark, inbox, out_dir)
        industry_codes_df = select_columns(records, ("id", "industry_code"))
        self.industries = cast_to_categorical(industry_codes_df, ["industry_code"])
        self.table = self.outputs.table("industry_evidence")

    def stream(self, reader: DataStreamReader) -> DataFrame:
        labels_df = reader.schema(get_input_schema("train_labels")).parquet(self.inbox)
        return count_classes(
            filter_labelled(labels_df).join(self.industries, "id"), ["industry_code"]
        )

    def process(self, batch_df: DataFrame, number: int) -> None:
        woe_df = add_woe_statistics(
            batch_df.selectExpr("*", "'industry_code' AS feature")
        )
        self.table.replace(woe_df.drop("feature"), f"batch-{number}")


def stream_category_woe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the labels and return the final WoE statistics for each industry."""
    out_dir = resolve_output_dir(spark, out_dir)
    records_df = read_input(spark, data_dir, "enterprise_train")
    job = IndustryWoeStream(spark, f"{out_dir}/label_inbox", out_dir, records_df)
    job.replay(read_input(spark, data_dir, "train_labels"), "hash(id)")
    return job.table.read()

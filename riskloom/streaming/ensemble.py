"""Streaming updates of an ensemble's mean score from its member models' predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskloom.operators.relational import nullify_non_finite
from riskloom.operators.scaling import compute_min_max
from riskloom.operators.scores import scaled_mean
from riskloom.session import resolve_output_dir
from riskloom.sources.inputs import get_input_schema, read_input
from riskloom.streaming.job import StreamJob


class EnsembleAverage(StreamJob):
    """Stores deduplicated predictions and computes the mean min-max scaled score per id on demand.

    A prediction that widens its model's range changes all of that model's scaled scores. Scaling
    is therefore deferred to read time, which keeps the cost of a batch independent of history size.
    """

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str):
        super().__init__(spark, inbox, out_dir)
        self.predictions = self.outputs.table("member_predictions")

    def stream(self, reader: DataStreamReader) -> DataFrame:
        predictions_df = reader.schema(get_input_schema("member_scores")).parquet(
            self.inbox
        )
        return nullify_non_finite(predictions_df, ["score"]).dropDuplicates(
            ["id", "model"]
        )

    def process(self, batch_df: DataFrame, number: int) -> None:
        self.predictions.append(batch_df, f"batch-{number}")

    def current(self) -> DataFrame:
        """Return the mean scores as of the last committed micro-batch."""
        predictions_df = self.predictions.read()
        return scaled_mean(
            predictions_df, compute_min_max(predictions_df, "score", ["model"])
        )


def stream_ensemble_mean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the member predictions and return the final mean score for each enterprise."""
    out_dir = resolve_output_dir(spark, out_dir)
    job = EnsembleAverage(spark, f"{out_dir}/prediction_inbox", out_dir)
    job.replay(read_input(spark, data_dir, "member_scores"), "hash(id, model)")
    return job.current()

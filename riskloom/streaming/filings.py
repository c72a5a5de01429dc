"""Streaming feature derivation and scoring for filings.

No watermark is set because filings that are weeks late or undated must still be processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskloom.boosting.forest import ModelCollection
from riskloom.enterprise import (
    AMOUNT_COLUMNS,
    DELTA_COLUMNS,
    DERIVED_COLUMNS,
    LATEST_FILING_ORDER,
)
from riskloom.features import clean_amounts, derive_features
from riskloom.functions.sql import select_columns
from riskloom.operators.derivation import add_period_deltas
from riskloom.operators.relational import get_latest_records
from riskloom.session import resolve_output_dir
from riskloom.sources.inputs import get_input_schema, read_input
from riskloom.sources.store import KeyedTable
from riskloom.streaming.job import StreamJob

_ARRIVAL_ORDER = "month(received_at) - 1"


class FilingFeatureStream(StreamJob):
    """Appends each filing's totals, ratios and yearly deltas to a table exactly once.

    The streaming state holds every filing id seen so far, for deduplication.
    """

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str):
        super().__init__(spark, inbox, out_dir)
        self.table = self.outputs.table("filing_features")

    def stream(self, reader: DataStreamReader) -> DataFrame:
        filings_df = reader.schema(get_input_schema("enterprise_filings")).parquet(
            self.inbox
        )
        derived_df = add_period_deltas(derive_features(filings_df))
        features_df = select_columns(
            derived_df, ("filing_id", "id", *DERIVED_COLUMNS, *DELTA_COLUMNS)
        )
        return features_df.dropDuplicates(["filing_id"])

    def process(self, batch_df: DataFrame, number: int) -> None:
        self.table.append(batch_df, f"batch-{number}")


class FilingScoreStream(StreamJob):
    """Maintains a table of each enterprise's score, based on its latest filing.

    The stream is stateless because the keyed table already resolves each id to its latest filing.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, out_dir: str, models: ModelCollection
    ):
        super().__init__(spark, inbox, out_dir)
        self.models = models
        self.table = KeyedTable(
            spark, self.outputs.path("current_scores"), "id", LATEST_FILING_ORDER
        )

    def stream(self, reader: DataStreamReader) -> DataFrame:
        filings_df = reader.schema(get_input_schema("enterprise_filings")).parquet(
            self.inbox
        )
        return select_columns(
            clean_amounts(filings_df), ("id", *LATEST_FILING_ORDER, *AMOUNT_COLUMNS)
        )

    def process(self, batch_df: DataFrame, number: int) -> None:
        latest_df = get_latest_records(batch_df, "id", LATEST_FILING_ORDER)
        scored_df = self.models.mean_probability(
            latest_df, ("id", *LATEST_FILING_ORDER), "score"
        )
        self.table.upsert(scored_df, f"batch-{number}")


def stream_derive_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the filings in arrival order and return the derived features for each."""
    out_dir = resolve_output_dir(spark, out_dir)
    job = FilingFeatureStream(spark, f"{out_dir}/filing_inbox", out_dir)
    job.replay(read_input(spark, data_dir, "enterprise_filings"), _ARRIVAL_ORDER)
    return job.table.read()


def stream_score_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the filings through the saved models and return each enterprise's current score."""
    out_dir = resolve_output_dir(spark, out_dir)
    models = ModelCollection(read_input(spark, data_dir, "tree_nodes"))
    job = FilingScoreStream(spark, f"{out_dir}/filing_inbox", out_dir, models)
    job.replay(read_input(spark, data_dir, "enterprise_filings"), _ARRIVAL_ORDER)
    return select_columns(job.table.read(), ("id", "filing_id", "score"))

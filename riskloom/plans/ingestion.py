"""Jobs that ingest delivered CSV files and export intermediate datasets as CSV."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import clean_amounts
from riskloom.functions.sql import select_columns
from riskloom.operators.derivation import add_ratios
from riskloom.sources.deliveries import validate_lines, get_rejected_lines
from riskloom.sources.inputs import read_input
from riskloom.sources.outputs import OutputPublisher
from riskloom.streaming.deliveries import DeliveryLoader


def ingest_enterprise_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived deliveries into a typed table and quarantine invalid lines.

    The lines are restored as CSV files in ``inbox``. The loader tracks the files it has
    processed, so the job is idempotent. Returns the ``accepted`` table.
    """
    publisher = OutputPublisher(spark, out_dir)
    loader = DeliveryLoader(spark, publisher.path("inbox"), publisher.folder)
    loader.deliver(read_input(spark, data_dir, "csv_lines"), "archive")
    loader.catch_up()
    return loader.accepted.read()


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every delivered line that fails validation, so that the sender can correct it."""
    lines_df = read_input(spark, data_dir, "csv_lines").filter("line_no <> 1")
    rejected_df = get_rejected_lines(validate_lines(lines_df))
    return select_columns(
        rejected_df, ("line_id", "file_name", "line_no", "reason", "column_name")
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the test records, with a ratio that can be infinite, to CSV and read them back."""
    records_df = clean_amounts(read_input(spark, data_dir, "enterprise_test"))
    with_ratio_df = add_ratios(records_df, [("investment", "capital")])
    return OutputPublisher(spark, out_dir).publish_csv("test_records", with_ratio_df)

"""Jobs that derive row-level features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.enterprise import TIME_COLUMNS
from riskloom.features import derive_features, get_record_columns
from riskloom.functions.sql import select_columns
from riskloom.operators.derivation import add_period_deltas, parse_time_columns
from riskloom.operators.relational import project_columns
from riskloom.session import materialize
from riskloom.sources.inputs import read_enterprises, read_input, read_training
from riskloom.sources.outputs import OutputPublisher


def derived_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training records with their scope count, total tax, ratios and label."""
    derived_df = derive_features(read_training(spark, data_dir))
    return select_columns(
        derived_df, [*(name for name in derived_df.columns if name != "label"), "label"]
    )


def derived_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test records with their scope count, total tax and ratios."""
    return derive_features(read_input(spark, data_dir, "enterprise_test"))


def derive_train_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the training records as CSV, with scope count, total tax, ratios and labels added."""
    derived_df = materialize(derived_train(spark, data_dir))
    OutputPublisher(spark, out_dir).publish_csv("train_derived_csv", derived_df)
    return derived_df


def derive_test_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the test records as CSV, with scope count, total tax and ratios added."""
    derived_df = derived_test(spark, data_dir)
    OutputPublisher(spark, out_dir).publish_csv("test_derived_csv", derived_df)
    return derived_df


def clock_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five time string columns into numbers for binning; invalid values become -1."""
    times_df = select_columns(
        read_enterprises(spark, data_dir), ("id", "is_train", *TIME_COLUMNS)
    )
    return parse_time_columns(times_df, TIME_COLUMNS)


def period_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the balance columns by name and compute each balance's change over the year."""
    enterprises_df = read_enterprises(spark, data_dir)
    return project_columns(
        add_period_deltas(enterprises_df), drop=get_record_columns(enterprises_df)
    )

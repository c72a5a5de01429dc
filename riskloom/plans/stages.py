"""A resumable pipeline from raw records to feature tables that persists each stage."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import (
    fit_enterprise_scorecard,
    build_model_features,
    prepare_scorecard_inputs,
)
from riskloom.functions.sql import select_columns
from riskloom.operators.relational import (
    union_train_test,
    get_table_shape,
    union_all,
    split_train_test,
)
from riskloom.plans.derivation import derived_test, derived_train
from riskloom.sources.inputs import get_input_version
from riskloom.sources.outputs import OutputPublisher

STAGES = ("train_derived", "test_derived", "train_ready", "test_ready")


def run_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_stage: str = STAGES[-1],
) -> DataFrame:
    """Build and persist the stages through ``last_stage``, reusing any that are already complete.

    A stage is rebuilt if its input files have changed. Returns each persisted stage's shape, its
    labelled row count and whether it was reused.
    """
    if last_stage not in STAGES:
        raise ValueError(
            f"unknown stage {last_stage!r}; the stages are {', '.join(STAGES)}"
        )
    publisher = OutputPublisher(spark, out_dir)
    input_version = get_input_version(spark, data_dir)

    @cache
    def build_train_test_features() -> tuple[DataFrame, DataFrame]:
        train_df = publisher.table("train_derived").read()
        test_df = publisher.table("test_derived").read()
        inputs_df = prepare_scorecard_inputs(union_train_test(train_df, test_df))
        return split_train_test(
            build_model_features(inputs_df, fit_enterprise_scorecard(inputs_df))
        )

    builders = {
        "train_derived": lambda: derived_train(spark, data_dir),
        "test_derived": lambda: derived_test(spark, data_dir),
        "train_ready": lambda: build_train_test_features()[0],
        "test_ready": lambda: build_train_test_features()[1],
    }
    report_dfs = []
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        table = publisher.table(stage)
        reused = table.ensure(input_version, builders[stage])
        report_dfs.append(_build_stage_report(stage, table.read(), reused))
    return union_all(report_dfs)


def _build_stage_report(stage: str, stage_df: DataFrame, reused: bool) -> DataFrame:
    labelled_count_expr = (
        "count_if(label IN (0, 1))" if "label" in stage_df.columns else "0L"
    )
    shape_df = get_table_shape(stage_df, labelled=labelled_count_expr)
    return select_columns(
        shape_df,
        ["stage", *shape_df.columns],
        {"stage": f"'{stage}'", "reused": str(reused)},
    )

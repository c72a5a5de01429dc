"""Jobs that compare, blend and export the scores of trained models."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.enterprise import BLEND_WEIGHTS
from riskloom.functions.sql import (
    with_columns,
    literal,
    format_literals,
    select_columns,
)
from riskloom.operators import scores
from riskloom.operators.correlation import pearson_matrix
from riskloom.session import materialize
from riskloom.sources.csv_files import read_score_file
from riskloom.sources.inputs import read_input
from riskloom.sources.outputs import OutputPublisher


def _read_score_files(
    spark: SparkSession, data_dir: str, models: str = "abc"
) -> dict[str, DataFrame]:
    return {model: read_input(spark, data_dir, f"scores_{model}") for model in models}


def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three models' scores on id, keeping the ids of the last model."""
    return scores.align(_read_score_files(spark, data_dir))


def preview_scores(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the aligned scores of the lowest ids for inspection before comparing or blending."""
    return scores.preview_aligned(_read_score_files(spark, data_dir), count)


def compare_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate three models' score files to assess whether blending them could help.

    Scores are read back from their ``ID,Label`` files so that they are compared in the submission
    format. The first aligned rows are published as ``score_preview``.
    """
    publisher = OutputPublisher(spark, out_dir)
    scores_by_model = {
        model: publisher.publish_scores(f"scores_{model}", df)
        for model, df in _read_score_files(spark, data_dir).items()
    }
    publisher.publish("score_preview", scores.preview_aligned(scores_by_model))
    correlations_df = scores.correlate_aligned(scores_by_model)
    return correlations_df.selectExpr(
        "column_x AS model_x", "column_y AS model_y", "n", "r"
    )


def blend_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the weighted blend of the first two models as a new submission."""
    blended_df = scores.blend(
        list(_read_score_files(spark, data_dir, "ab").values()), BLEND_WEIGHTS
    )
    return OutputPublisher(spark, out_dir).publish_scores("blend", blended_df)


def blend_submissions(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    paths: Sequence[str] = (),
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Compare two or more ``ID,Label`` files or directories, and publish their weighted ``blend``.

    Relative ``paths`` are resolved against ``base_dir``, and weights are equal by default. The last
    file determines the output ids. Returns the aligned scores, the blend as ``label`` and pairwise
    correlations as ``r_12`` and so on. The correlations are also published as ``blend_correlations``.
    """
    if len(paths) < 2 or len(weights or paths) != len(paths):
        raise ValueError(
            "name two or more score files, and a weight for each or for none"
        )
    resolved_paths = (
        path if "://" in path else posixpath.join(base_dir, path) for path in paths
    )
    score_dfs = [
        read_score_file(spark, resolved_path) for resolved_path in resolved_paths
    ]
    blended_df = materialize(
        scores.blend(score_dfs, weights or [1 / len(paths)] * len(paths))
    )
    publisher = OutputPublisher(spark, out_dir)
    paths_array_expr = f"array({format_literals(paths)})"
    publisher.publish_scores("blend", blended_df)

    correlations_df = pearson_matrix(
        blended_df, blended_df.drop("id", "label").columns
    ).filter("x < y")
    path_exprs = {
        "path_x": f"{paths_array_expr}[x]",
        "path_y": f"{paths_array_expr}[y]",
    }
    report_df = select_columns(correlations_df, ("x", "y", "n", "r"), path_exprs)
    report_df = publisher.publish("blend_correlations", report_df)
    pad_width = len(str(len(paths)))
    correlation_exprs = {
        f"r_{pair.x + 1:0{pad_width}}{pair.y + 1:0{pad_width}}": f"double({literal(pair.r)})"
        for pair in sorted(report_df.collect())
    }
    return with_columns(blended_df, correlation_exprs)


def export_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the first model's scores sorted by id, with exactly one row per test enterprise.

    Unscored test ids and scored ids outside the test set are published as ``submission_problems``.
    """
    publisher = OutputPublisher(spark, out_dir)
    test_ids_df = read_input(spark, data_dir, "enterprise_test").selectExpr(
        "id", "true AS is_test"
    )
    scores_df = scores.one_score_per_id(read_input(spark, data_dir, "scores_a"))
    joined_df = materialize(test_ids_df.join(scores_df, "id", "full"))
    problem_expr = "CASE WHEN is_test IS NULL THEN 'unknown_id' WHEN label IS NULL THEN 'no_score' END"
    problems_df = select_columns(joined_df, ["id"], {"problem": problem_expr}).filter(
        "problem IS NOT NULL"
    )
    publisher.publish("submission_problems", problems_df)
    return publisher.publish_scores(
        "submission", joined_df.filter("is_test").orderBy("id")
    )


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the ensemble members' scores, min-max scaling each so that none dominates."""
    return scores.ensemble_mean(read_input(spark, data_dir, "member_scores"))


def member_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations between the ensemble members' scores."""
    return scores.member_correlation(read_input(spark, data_dir, "member_scores"))

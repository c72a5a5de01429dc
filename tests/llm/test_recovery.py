"""Test recovery from task failures and cleanup of scratch tables in the shared directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from riskloom.llm import jobs
from riskloom.llm.tables import scratch
from riskloom.session import get_shared_dir
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "corpus_job",
    [
        jobs.group_near_duplicates,
        jobs.remove_repeated_passages,
        jobs.report_contamination,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_after_task_retries(
    spark, small_dir, monkeypatch, corpus_job
):
    expected = corpus_job(spark, small_dir).toArrow()
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_with_failures(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise InterruptedError("lost for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_failures)
    assert_rows_equal(corpus_job(spark, small_dir), expected)


def test_scratch_tables_use_shared_dir_and_are_deleted_on_error(spark):
    with pytest.raises(InterruptedError), scratch(spark) as materialize:
        part_file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert part_file.exists() and part_file.is_relative_to(
            urlparse(get_shared_dir(spark)).path
        )
        raise InterruptedError
    assert not part_file.parents[1].exists() and part_file.parents[2].exists()

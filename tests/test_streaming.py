"""Streams stopped at their worst moments, and deliveries as real files."""

import pytest

from riskloom.plans import ingestion, submissions_sql
from riskloom.session import create_small_df
from riskloom.sources import deliveries, files
from riskloom.sources.inputs import get_input_schema, read_input
from riskloom.sources.store import Table
from riskloom.streaming import results_sql
from riskloom.streaming.deliveries import load_deliveries, stream_ingest_csv
from riskloom.streaming.ensemble import EnsembleAverage, stream_ensemble_mean
from riskloom.streaming.filings import (
    FilingFeatureStream,
    stream_derive_features,
    stream_score_filings,
)
from riskloom.streaming.labels import stream_category_woe
from tests.support import assert_rows_equal, run_sql, read_table_rows

STREAMS = {
    stream_ingest_csv: results_sql.FILE_COUNTS,
    stream_derive_features: results_sql.FILING_FEATURES,
    stream_score_filings: results_sql.CURRENT_SCORES,
    stream_category_woe: results_sql.INDUSTRY_WOE,
    stream_ensemble_mean: submissions_sql.ENSEMBLE_MEANS,
}


@pytest.mark.parametrize(
    "write_completes", [False, True], ids=["during a write", "after a write"]
)
@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stop_within_a_batch_loses_and_doubles_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job, write_completes
):
    write_text = files.write_text

    def stop_in_second_batch(session, path, text):
        if "batch-1" not in path or write_completes:
            write_text(session, path, text)
        if "batch-1" in path:
            raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "write_text", stop_in_second_batch)
        job(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        job(spark, awkward_dir, str(tmp_path)), run_sql(awkward_dir, STREAMS[job])
    )


def test_averages_follow_each_batch_and_count_a_later_copy_once(
    spark, tmp_path, monkeypatch
):
    job = EnsembleAverage(spark, f"{tmp_path}/inbox", str(tmp_path))
    steps = [
        ([(1, 1, 0.0), (2, 1, 4.0)], {1: 0.0, 2: 1.0}),
        ([(3, 1, 1.0), (2, 1, 4.0), (4, 2, None)], {1: 0.0, 2: 1.0, 3: 0.25, 4: None}),
        ([(4, 1, 8.0)], {1: 0.0, 2: 0.5, 3: 0.125, 4: 1.0}),
    ]
    for number, (rows, averages) in enumerate(steps):
        job.deliver(
            create_small_df(spark, rows, get_input_schema("member_scores")),
            f"step-{number}",
        )
        with monkeypatch.context() as patch:
            patch.delattr(Table, "read")
            job.catch_up()
        expected = [
            (key, int(label is not None), label) for key, label in averages.items()
        ]
        assert sorted(job.current().collect()) == expected


def test_a_filing_that_comes_again_in_a_later_batch_is_derived_once(
    spark, small_dir, tmp_path
):
    job = FilingFeatureStream(spark, f"{tmp_path}/inbox", str(tmp_path))
    filings = read_input(spark, small_dir, "enterprise_filings")
    for name, rows in (("some", filings.filter("filing_id % 2 = 0")), ("all", filings)):
        job.deliver(rows, name)
        job.catch_up()
    assert_rows_equal(
        job.table.read().select("filing_id"), filings.select("filing_id").distinct()
    )


def test_loading_the_same_files_again_adds_no_rows(spark, awkward_dir, tmp_path):
    first = ingestion.ingest_enterprise_csv(spark, awkward_dir, str(tmp_path))
    second = ingestion.ingest_enterprise_csv(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(second, first)
    rejected = Table(spark, f"{tmp_path}/quarantine").read().count()
    lines = [
        row for row in read_table_rows(awkward_dir, "csv_lines") if row["line_no"] != 1
    ]
    assert second.count() + rejected == len(lines)


def make_csv_line(key):
    return f"{key}" + "," * 33


def test_new_files_are_loaded_under_their_own_names(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # The bad lines are made up for the test.
    lines = [
        deliveries.build_source_header(),
        make_csv_line(1),
        "",
        make_csv_line(1),
        "cut,short",
        make_csv_line(2),
    ]
    (inbox / "三月 a+b%.csv").write_text("\r\n".join(lines), "utf-8-sig")
    assert load_deliveries(spark, str(inbox), str(tmp_path)).collect() == [
        ("三月 a+b%.csv", 3, 1, 2)
    ]
    (inbox / "april.csv").write_text("\n".join(lines[:2]), "utf-8")
    tallies = load_deliveries(spark, str(inbox), str(tmp_path)).collect()
    assert sorted(tallies) == [("april.csv", 1, 0, 1), ("三月 a+b%.csv", 3, 1, 2)]


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    inbox = tmp_path / "inbox"
    source = deliveries.build_source_header().split(",")
    inbox.mkdir()
    values = list(map(str, range(34)))
    # The layouts and the bad lines are made up for the test.
    delivered = {
        "reversed.csv": [[*source[::-1], '"a, b"'], [*values[::-1], "x"], values],
        "faulty.csv": [[source[1], *source[1:]], values],
        "headless.csv": [values, values],
    }
    for name, lines in delivered.items():
        (inbox / name).write_text("\n".join(map(",".join, lines)), "utf-8-sig")
    tallies = load_deliveries(spark, str(inbox), str(tmp_path)).collect()
    assert tallies == [("reversed.csv", 1, 1, 1)]
    (row,) = Table(spark, f"{tmp_path}/accepted").read().collect()
    assert list(map(int, row[1:])) == list(range(34))
    faulty, headless = sorted(
        Table(spark, f"{tmp_path}/rejected_files").read().collect()
    )
    assert (
        faulty[:3] == ("faulty.csv", ["id"], ["enterprise_type"])
        and len(headless.lacking) == 34
    )

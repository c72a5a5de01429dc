"""Tests for table storage, CSV I/O, input validation, and job outputs."""

import csv
import math
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom import cli
from riskloom.enterprise import AMOUNT_COLUMNS, RECORD_COLUMNS
from riskloom.plans import (
    derivation,
    filings,
    ingestion_sql,
    preparation,
    quality,
    scoring,
    scoring_sql,
    screening,
    stages,
    submissions,
    submissions_sql,
)
from riskloom.plans.scorecards import build_feature_table
from riskloom.session import get_shared_dir, create_small_df
from riskloom.sources.csv_files import CsvTable, read_csv, read_score_file
from riskloom.sources.deliveries import build_source_header
from riskloom.sources.inputs import SchemaError, read_input
from riskloom.sources.store import KeyedTable, Table
from tests.support import assert_rows_equal, run_sql, read_table_rows


def ids(table):
    return sorted(row.id for row in table.read().collect())


def snapshot_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_table_reads_latest_overwrite_and_subsequent_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    table.append(spark.range(1)).replace(spark.range(1, 3)).append(
        spark.range(3, 4), "once"
    )
    assert ids(table.append(spark.range(9), "once")) == [1, 2, 3]
    assert ids(table.replace(table.read().filter("id > 1"))) == [2, 3]
    assert len(table.superseded()) == 3 and len(table.folders()) == 1
    assert table.replace(spark.range(0)).read().dtypes == [("id", "bigint")]


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).filter("id < 8 OR raise_error('stopped') IS NULL"), "retried"
        )
    assert ids(table) == [0, 1]
    assert ids(table.replace(spark.range(3), "retried")) == [0, 1, 2]


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", ["version"], compact_after=2)
    batches = [[(1, 5), (2, None)], [(1, 4), (2, 0)], [(3, 1)], [(1, 6), (3, None)]]
    for batch, expected_dir_count in zip(batches, (1, 2, 1, 2)):
        table.upsert(create_small_df(spark, batch, "id INT, version INT"))
        assert len(table.folders()) == expected_dir_count
    assert dict(table.read().collect()) == {1: 6, 2: 0, 3: 1}


@settings(max_examples=15, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.none() | st.text() | st.text('",\\\r\n #\0\N{BYTE ORDER MARK}a'),
            st.none() | st.floats(allow_nan=False),
            st.sampled_from([None, "NA", "nan", "null", '""', " ", "\r", "a\r\n"]),
        ),
        min_size=20,
    )
)
def test_csv_round_trips_arbitrary_strings_and_doubles(spark, tmp_path_factory, rows):
    table = CsvTable(spark, str(tmp_path_factory.mktemp("csv")))
    table.replace(
        create_small_df(spark, rows, "a STRING, x DOUBLE, b STRING").coalesce(1)
    )
    assert table.read().collect() == [(a or None, x, b) for a, x, b in rows]


def test_csv_round_trips_special_character_sequences(spark, tmp_path):
    special_chars = ["", *'",\\\r\n #\0\N{BYTE ORDER MARK}a']
    values = sorted(
        {"".join(chars) for chars in product(special_chars, repeat=4)} - {""}
    )
    df = create_small_df(
        spark, zip(values, values), "first STRING, last STRING"
    ).coalesce(1)
    assert CsvTable(spark, str(tmp_path)).replace(df).read().collect() == df.collect()


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_reads_csv_with_or_without_bom(spark, tmp_path, encoding):
    (tmp_path / "scores.csv").write_text(
        "ID,Label\r\n1,0.5\r\n2,\r\n3,Infinity\r\n", encoding
    )
    assert dict(read_score_file(spark, str(tmp_path)).collect()) == {
        1: 0.5,
        2: None,
        3: math.inf,
    }
    assert read_csv(spark, str(tmp_path), "id INT, text STRING").first() == (1, "0.5")


def test_reads_csv_input_with_source_columns_in_any_order(spark, small_dir, tmp_path):
    edge_case_values = {"status": "NA", "scope": 'a,\n"b"'}
    rows = [
        row | edge_case_values for row in read_table_rows(small_dir, "enterprise_test")
    ]
    column_mapping = dict(
        zip(build_source_header().split(","), ("id", *RECORD_COLUMNS))
    )
    with open(
        tmp_path / "enterprise_test.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        writer = csv.DictWriter(file, sorted(column_mapping, reverse=True))
        writer.writeheader()
        writer.writerows(
            {source: row[name] for source, name in column_mapping.items()}
            for row in rows
        )
    actual_df = read_input(spark, str(tmp_path), "enterprise_test")
    assert actual_df.select("status", "scope").distinct().collect() == [
        (None, 'a,\n"b"')
    ]
    expected_df = read_input(spark, small_dir, "enterprise_test").replace(
        math.nan, None
    )
    assert_rows_equal(
        actual_df.select("id", *AMOUNT_COLUMNS),
        expected_df.select("id", *AMOUNT_COLUMNS),
    )


def test_large_csv_input_is_split_across_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "8192")
    lines = [
        build_source_header(),
        *(f'{key},"a, ""b"""' + "," * 32 for key in range(2000)),
    ]
    (tmp_path / "enterprise_test.csv").write_text("\r\n".join(lines), "utf-8-sig")
    df = read_input(spark, str(tmp_path), "enterprise_test")
    rows = df.selectExpr(
        "id", "enterprise_type", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == [(key, 'a, "b"') for key in range(2000)]
    assert len({row.task for row in rows}) > 5


def test_schema_error_lists_all_missing_and_mistyped_columns(
    spark, small_dir, tmp_path
):
    df = read_input(spark, small_dir, "enterprise_test").drop("vat", "postcode")
    df.selectExpr("*", "1 AS postcode").write.parquet(
        f"{tmp_path}/enterprise_test.parquet"
    )
    with pytest.raises(
        SchemaError, match=r"postcode is int, not string; vat \(double\) is absent"
    ):
        derivation.derive_test_features(spark, str(tmp_path))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_rerun_overwrites_previous_output(spark, small_dir, awkward_dir, tmp_path):
    derivation.derive_train_features(spark, awkward_dir, str(tmp_path))
    derived_df = derivation.derive_train_features(spark, small_dir, str(tmp_path))
    output_df = CsvTable(spark, f"{tmp_path}/train_derived_csv").read()
    assert_rows_equal(output_df, derived_df.replace("", None))


def test_external_reader_sees_only_latest_committed_csv(spark, tmp_path):
    table = CsvTable(spark, f"{tmp_path}/out").replace(spark.range(0, 9, 1, 3))
    table.replace(table.read().filter("id > 6"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(9).filter("id < 8 OR raise_error('stopped') IS NULL"))
    actual_df = spark.read.csv(table.path, header=True, recursiveFileLookup=True)
    assert sorted(actual_df.collect()) == [("7",), ("8",)]


def test_csv_table_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        CsvTable(spark, str(tmp_path)).replace(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_compares_and_blends_arbitrary_score_files(spark, tmp_path):
    score_files = {
        "a.csv": "1,1\n2,3\n3,5",
        "b.csv": "1,8\n2,4\n9,0",
        "c.csv": "1,2\n2,2\n3,2\n4,",
    }
    for name, lines in score_files.items():
        (tmp_path / name).write_text(f"ID,Label\n{lines}")
    base_dir = str(tmp_path)
    paths = ["a.csv", "b.csv", f"{tmp_path}/c.csv"]
    submissions.blend_submissions(spark, base_dir, base_dir, paths[:2])
    blended_df = submissions.blend_submissions(
        spark, base_dir, base_dir, paths, [0.5, 0.25, 0.25]
    )
    expected = [
        (1, 1, 8, 2, 3),
        (2, 3, 4, 2, 3),
        (3, 5, None, 2, None),
        (4, *[None] * 4),
    ]
    assert sorted(row[:5] for row in blended_df.collect()) == expected
    assert blended_df.select("r_12", "r_13", "r_23").first() == (
        pytest.approx(-1),
        None,
        None,
    )
    assert_rows_equal(
        read_score_file(spark, f"{base_dir}/blend"), blended_df.select("id", "label")
    )
    with pytest.raises(ValueError, match="a weight for each"):
        submissions.blend_submissions(spark, base_dir, base_dir, paths, [1])


def test_compare_scores_writes_preview(spark, awkward_dir, tmp_path):
    submissions.compare_scores(spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, submissions_sql.ALIGNED_SCORES_PREVIEW)
    assert_rows_equal(Table(spark, f"{tmp_path}/score_preview").read(), expected)


def test_saved_ensemble_records_best_round_and_auc_per_model(
    spark, awkward_dir, tmp_path
):
    scoring.saved_ensemble_submission(spark, awkward_dir, str(tmp_path))
    expected_sql = f"""SELECT model, max(best_round) AS best_round, max(auc) AS auc,
        avg(max(auc)) OVER () AS mean_auc FROM ({scoring_sql.AUC_BY_ROUND}) GROUP BY model"""
    assert_rows_equal(
        Table(spark, f"{tmp_path}/saved_members").read(),
        run_sql(awkward_dir, expected_sql),
    )


def test_csv_scoring_quarantines_malformed_lines(spark, awkward_dir, tmp_path):
    scoring.score_delivered_csv(spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, ingestion_sql.REJECTED_LINES)
    rejected_df = Table(spark, f"{tmp_path}/rejected_lines").read()
    assert_rows_equal(rejected_df.select(expected.column_names), expected)


def test_export_submission_sorts_by_id_and_reports_problems(
    spark, awkward_dir, tmp_path
):
    scores = dict(
        submissions.export_submission(spark, awkward_dir, str(tmp_path)).collect()
    )
    written_ids = []
    for part_file in sorted(tmp_path.glob("submission/*.csv")):
        header, *lines = part_file.read_text().splitlines()
        assert header == "ID,Label"
        written_ids += [int(line.split(",")[0]) for line in lines]
    assert written_ids == sorted(
        row["id"] for row in read_table_rows(awkward_dir, "enterprise_test")
    )
    unknown_ids = {row["id"] for row in read_table_rows(awkward_dir, "scores_a")} - set(
        scores
    )
    unscored_ids = {key for key, score in scores.items() if score is None}
    problems = dict(Table(spark, f"{tmp_path}/submission_problems").read().collect())
    assert problems == dict.fromkeys(unknown_ids, "unknown_id") | dict.fromkeys(
        unscored_ids, "no_score"
    )


def test_ids_failing_validation_are_quarantined(spark, awkward_dir, tmp_path):
    quality.validate_inputs(spark, awkward_dir, str(tmp_path))
    failures = (
        Table(spark, f"{tmp_path}/input_quarantine").read().filter("id = 420").collect()
    )
    assert {row.check_name for row in failures} >= {
        "test_with_label",
        "label_without_row",
    }


def test_completeness_split_writes_full_records_partitioned_by_subset(
    spark, small_dir, tmp_path
):
    result_df = preparation.split_by_completeness(spark, small_dir, str(tmp_path))
    (version_dir,) = Table(spark, f"{tmp_path}/by_completeness").folders()
    for subset, count in result_df.groupBy("subset").count().collect():
        partition_df = spark.read.parquet(f"{version_dir}/subset={subset}")
        assert partition_df.count() == count and set(RECORD_COLUMNS) < set(
            partition_df.columns
        )


@pytest.mark.parametrize(
    "job, name",
    [
        (screening.low_variance_filter, "varied_test"),
        (screening.collinear_filter, "independent_train"),
    ],
)
def test_output_excludes_dropped_columns(spark, awkward_dir, tmp_path, job, name):
    report_df = job(spark, awkward_dir, str(tmp_path))
    dropped = {row.column_name for row in report_df.filter("dropped").collect()}
    columns = Table(spark, f"{tmp_path}/{name}").read().columns
    assert dropped and columns == [
        "id",
        *(column for column in RECORD_COLUMNS if column not in dropped),
    ]


def test_patch_missing_amounts_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        filings.patch_missing_amounts(spark, awkward_dir, str(tmp_path)) for _ in "12"
    )
    assert_rows_equal(second_df.drop("patched"), first_df.drop("patched"))
    assert (
        second_df.filter("patched > 0").isEmpty()
        and not first_df.filter("patched > 0").isEmpty()
    )


def test_merge_is_independent_of_batch_boundaries_order_and_replays(
    spark, awkward_dir, tmp_path
):
    enterprise_table = filings.EnterpriseTable(spark, str(tmp_path))
    enterprise_table.table.compact_after = 2
    enterprise_table.start_from(read_input(spark, awkward_dir, "enterprise_test"))
    filings_df = read_input(spark, awkward_dir, "enterprise_filings")
    for remainder in (2, 0, 2, 1, 0):
        enterprise_table.merge(filings_df.filter(f"filing_id % 3 = {remainder}"))
    assert_rows_equal(
        enterprise_table.read(), filings.upsert_filings(spark, awkward_dir)
    )


def test_resumed_run_reuses_only_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    stages.run_stages(spark, awkward_dir, str(tmp_path), "test_derived")
    completed_mtimes = snapshot_mtimes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("riskloom.sources.files.write_text", raise_interrupted)
        stages.run_stages(spark, awkward_dir, str(tmp_path))
    assert list(tmp_path.glob("train_ready/*/*.parquet"))

    report = stages.run_stages(spark, awkward_dir, str(tmp_path)).collect()
    assert {row.stage: (row.column_count, row.reused) for row in report} == dict(
        zip(stages.STAGES, [(54, True), (53, True), (102, False), (102, False)])
    )
    assert completed_mtimes.items() <= snapshot_mtimes(tmp_path).items()
    expected_df = build_feature_table(spark, awkward_dir)
    for stage, split_filter in (
        ("train_ready", "is_train"),
        ("test_ready", "NOT is_train"),
    ):
        resumed_df = Table(spark, f"{tmp_path}/{stage}").read()
        assert_rows_equal(resumed_df, expected_df.filter(split_filter).drop("is_train"))


def test_stages_are_rebuilt_when_inputs_change(spark, small_dir, awkward_dir, tmp_path):
    for data_dir in (small_dir, awkward_dir, small_dir):
        (stage,) = stages.run_stages(
            spark, data_dir, str(tmp_path), "train_derived"
        ).collect()
        assert (stage.row_count, stage.reused) == (
            len(read_table_rows(data_dir, "enterprise_train")),
            False,
        )


def test_cli_passes_hyperparameters_to_training(spark, small_dir, tmp_path):
    cli.main(
        [
            "rank_trained_features",
            small_dir,
            str(tmp_path),
            "max_rounds=1",
            "max_depth=1",
        ]
    )
    (importance_row,) = (
        Table(spark, f"{tmp_path}/results/rank_trained_features").read().collect()
    )
    assert importance_row.splits == 1

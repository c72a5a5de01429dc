"""Test helpers for reading tables without Spark and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from riskloom.sources.inputs import INPUT_TYPES


def parametrize_jobs(*jobs):
    """Parametrize a test so that its ``run`` fixture covers each of the given jobs."""
    return pytest.mark.parametrize(
        "job", jobs, ids=lambda job: getattr(job, "func", job).__name__
    )


def parametrize_dataset(dataset: str):
    """Restrict a test's ``run`` fixture to a single dataset."""
    return pytest.mark.parametrize("run", [dataset], indirect=True)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def to_records(table) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def copy_with_changes(data_dir: str, output_dir: Path, **transforms) -> str:
    """Copy the input tables to ``output_dir``, transforming the rows of the named tables."""
    output_dir.mkdir()
    for name in INPUT_TYPES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name in transforms:
            table = pa.Table.from_pylist(
                list(transforms[name](table.to_pylist())), table.schema
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_rows_equal(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine digits."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)

    def sort_key(row):
        return [(row[name] is None, _round_float(row[name])) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in columns
            if not _values_equal(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _round_float(value):
    return float(f"{value:.7e}") if isinstance(value, float) else value


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected

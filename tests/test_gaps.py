"""Tests for medians, the nearest-neighbour join and imputation."""

import statistics
from functools import partial

import numpy as np
import pytest

from riskloom.enterprise import AMOUNT_COLUMNS, CAPITAL_AND_TAX_COLUMNS
from riskloom.operators import medians, neighbours
from riskloom.operators.imputation import impute
from riskloom.plans import gaps, gaps_sql
from riskloom.session import create_small_df
from riskloom.sources.store import Table
from tests import brute_force
from tests.brute_force import is_present
from tests.support import to_records, run_sql

TWO_PREDICTOR_SCHEMA = "id BIGINT, target DOUBLE, a DOUBLE, b DOUBLE"


@pytest.fixture
def long_columns(spark):
    return spark.range(0, 200_000, 1, 7).selectExpr(
        "exp(randn(1) * 5) AS skewed",
        "IF(id % 2 = 0, -1D, id) AS half_tied",
        "IF(id = 0, NULL, double(id % 3)) AS odd_count",
        "double(NULL) AS empty",
    )


def expected_medians(df):
    values_by_column = {
        name: df.toArrow()[name].drop_null().to_pylist() for name in df.columns
    }
    return {
        name: statistics.median(values) if values else None
        for name, values in values_by_column.items()
    }


def test_medians_are_exact_when_input_exceeds_sketch_size(long_columns):
    actual = medians.exact_medians(long_columns, long_columns.columns)
    assert actual == expected_medians(long_columns)


def test_medians_are_exact_when_sketch_bounds_miss_the_median(
    long_columns, monkeypatch
):
    monkeypatch.setattr(medians, "SKETCH_ACCURACY", 5)
    actual = medians.exact_medians(long_columns, long_columns.columns)
    assert actual == expected_medians(long_columns)


def test_approximate_medians_have_small_rank_error(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    rows = brute_force.load_enterprises(data_dir)
    report = gaps.approx_fill_median(spark, data_dir, str(tmp_path)).collect()
    assert [entry.column_name for entry in report] == list(AMOUNT_COLUMNS)
    output_df = Table(spark, f"{tmp_path}/median_filled_test").read()
    imputed_by_id = {row["id"]: row for row in to_records(output_df)}
    for name, present_count, missing_count, fill_value in report:
        values = np.array([row[name] for row in rows if is_present(row[name])])
        assert (present_count, missing_count) == (len(values), len(rows) - len(values))
        assert max((values < fill_value).mean(), (values > fill_value).mean()) <= 0.501
        for row in (row for row in rows if not row["is_train"]):
            assert imputed_by_id[row["id"]][name] == (
                row[name] if is_present(row[name]) else fill_value
            )


@pytest.mark.parametrize("donors_per_cell", [40, 700, 10_000])
@pytest.mark.parametrize("shape", ["lattice", "line with outliers"])
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, donors_per_cell, shape
):
    monkeypatch.setattr(neighbours, "DONORS_PER_CELL", donors_per_cell)
    monkeypatch.setattr(neighbours, "VISITS_PER_TASK", 100)
    rng = np.random.default_rng(3)
    scales = {"x": 1.0, "y": 0.3, "z": 7.0}
    if shape == "lattice":
        donors = rng.integers(0, 9, (3000, 3)).astype(float)
        queries = rng.integers(-2, 11, (400, 3)).astype(float)
    else:
        donors = rng.lognormal(0, 2, (3000, 1)) * [1, 2, 3] + rng.normal(
            0, 0.01, (3000, 3)
        )
        queries = rng.lognormal(0, 3, (400, 3))
    donors[:1000] = donors[0]
    donor_ids = rng.permutation(len(donors))
    results = neighbours.nearest_neighbours(
        create_small_df(spark, queries.tolist(), "x DOUBLE, y DOUBLE, z DOUBLE"),
        create_small_df(
            spark, zip(donor_ids, *donors.T), "id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE"
        ),
        scales,
        k=35,
    ).collect()
    assert len(results) == len(np.unique(queries, axis=0))
    for *point, nearest in results:
        squared_distances = (((point - donors) / list(scales.values())) ** 2).sum(
            axis=1
        )
        top_k = np.lexsort((donor_ids, squared_distances))[:35]
        assert [tuple(donor) for donor in nearest] == list(
            zip(squared_distances[top_k], donor_ids[top_k])
        )


def test_approximate_search_is_exact_only_for_closest_neighbours(spark):
    points_df = spark.range(3000).selectExpr(
        "id", *(f"double(hash(id, {n})) AS x{n}" for n in (1, 2))
    )
    search = partial(
        neighbours.nearest_neighbours, points_df, points_df, {"x1": 1.0, "x2": 1.0}, 35
    )
    exact, approx = (
        np.array(
            [
                [donor.id for donor in row.neighbours]
                for row in sorted(result_df.collect())
            ]
        )
        for result_df in (search(), search(certain=20))
    )
    assert (approx[:, :20] == exact[:, :20]).all() and (approx != exact).any()


@pytest.mark.parametrize("many_cells", [False, True], ids=["as shipped", "many cells"])
def test_approximate_nearest_donors_have_high_recall(
    spark, medium_dir, monkeypatch, many_cells
):
    if many_cells:
        monkeypatch.setattr(neighbours, "DONORS_PER_CELL", 300)
    exact = run_sql(medium_dir, gaps_sql.NEAREST_DONORS).to_pandas()
    approx = gaps.approx_nearest_donors(spark, medium_dir).toPandas()
    assert (
        approx.groupby("id")
        .donor_id.nunique()
        .equals(exact.groupby("id").donor_id.nunique())
    )
    radius = approx.id.map(exact.groupby("id").distance.max())
    assert (approx.distance <= radius * (1 + 1e-9)).groupby(
        approx.id
    ).mean().min() >= 0.9
    matched = approx.merge(exact, on=["id", "donor_id"])
    assert np.allclose(matched.distance_x, matched.distance_y, rtol=1e-9, atol=0)


@pytest.mark.parametrize(
    "rows, fills",
    [
        ([(1, 4.0, 1.0, 1.0), (2, None, 9.0, 1.0)], {2: 4.0}),
        ([(1, 4.0, None, 1.0), (2, None, 9.0, 1.0)], {2: None}),
        ([(1, 4.0, 1.0, 1.0), (2, 5.0, 2.0, 1.0)], {}),
        (
            [
                (3, 9.0, 0.0, 0.0),
                (2, 2.0, 5.0, 5.0),
                (1, 4.0, 9.0, 9.0),
                (4, *[None] * 3),
            ],
            {4: 3.0},
        ),
    ],
    ids=["fewer donors than asked", "no donor", "no recipient", "no predictor"],
)
def test_impute_handles_edge_cases(spark, rows, fills):
    imputed_df = impute(
        create_small_df(spark, rows, TWO_PREDICTOR_SCHEMA),
        ["target"],
        ["target", "a", "b"],
        k=2,
    )
    expected = {
        (row_id, fills.get(row_id, value), a, b, int(fills.get(row_id) is not None))
        for row_id, value, a, b in rows
    }
    assert set(imputed_df.collect()) == expected

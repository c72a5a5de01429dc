"""K-nearest-neighbour (KNN) imputation of a target column from predictor columns.

Donors are rows that have the target and every predictor. Recipients are rows missing the target. A
recipient's missing predictor is filled with the median among recipients, or ignored if it is
missing for all of them. Differences are scaled by each predictor's standard deviation. Null, NaN
and infinite values count as missing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import with_columns, select_columns, quoted
from riskloom.functions.values import finite_or_null, fill_null
from riskloom.operators.lookup import lookup_join
from riskloom.operators.medians import exact_medians
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.relational import (
    drop_incomplete_rows,
    nullify_non_finite,
    split_by_null,
    fill_nulls_from_patch,
)
from riskloom.operators.scaling import compute_stddevs
from riskloom.session import materialize


class _FeatureSpace:
    """The feature space in which one target's recipients are compared with its donors.

    ``incomplete_df`` can be any subset of ``rows`` that contains all recipients.
    """

    def __init__(
        self,
        rows: DataFrame,
        incomplete_df: DataFrame,
        target: str,
        predictors: Sequence[str],
    ):
        _, recipients = split_by_null(incomplete_df, target)
        stddevs = compute_stddevs(rows, predictors)
        medians = exact_medians(recipients, predictors)
        self.scales = {}
        self._asking = {}
        donor_exprs = {}
        for i, name in enumerate(predictors):
            axis_col = f"_axis_{i}"
            has_median = medians[name] is not None
            recipient_expr = fill_null(name, medians[name]) if has_median else "0"
            self.scales[axis_col] = stddevs[name]
            self._asking[axis_col] = (
                f"nvl2({quoted(target)}, NULL, double({recipient_expr}))"
            )
            donor_exprs[axis_col] = f"double({quoted(name) if has_median else 0})"
        self.donors = with_columns(
            drop_incomplete_rows(rows, [target, *predictors]), donor_exprs
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add coordinate columns, populated for recipients and null for all other rows."""
        return with_columns(rows, self._asking)


def _select_finite_values(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    return select_columns(rows, [key], {name: finite_or_null(name) for name in columns})


def find_nearest_donors(
    rows: DataFrame,
    target: str,
    predictors: Sequence[str],
    k: int,
    key: str = "id",
    certain: int | None = None,
) -> DataFrame:
    """Return each recipient's key with ``donor_id`` and ``distance`` for its ``k`` nearest donors.

    If ``certain`` is set, only that many neighbours are guaranteed to be exact.
    """
    numeric_df = _select_finite_values(rows, key, [target, *predictors])
    space = _FeatureSpace(numeric_df, numeric_df, target, predictors)
    _, recipients = split_by_null(space.locate(numeric_df), target)
    neighbours_df = nearest_neighbours(
        recipients, space.donors, space.scales, k, key, certain=certain
    )
    matched_df = lookup_join(
        select_columns(recipients, [key, *space.scales]),
        neighbours_df,
        list(space.scales),
    )
    pairs_df = select_columns(matched_df, [key], {"donor": "explode(neighbours)"})
    return select_columns(
        pairs_df,
        [key],
        {"donor_id": f"donor.{quoted(key)}", "distance": "sqrt(donor.squared)"},
    )


def add_knn_estimates(
    queries: DataFrame,
    donors: DataFrame,
    target: str,
    scales: Mapping[str, float],
    k: int,
    key: str = "id",
) -> DataFrame:
    """Add ``estimate``, the mean target of the ``k`` nearest donors, or null if there are none."""
    neighbours_df = nearest_neighbours(queries, donors, scales, k, key, carry=[target])
    sum_expr = f"aggregate(neighbours.{quoted(target)}, 0D, (_total, _value) -> _total + _value)"
    estimates_df = select_columns(
        neighbours_df, scales, {"estimate": f"{sum_expr} / size(neighbours)"}
    )
    return lookup_join(queries, estimates_df, list(scales))


def impute(
    rows: DataFrame,
    targets: Sequence[str],
    columns: Sequence[str],
    k: int,
    key: str = "id",
) -> DataFrame:
    """Impute ``targets`` in order from the other ``columns``, reusing earlier imputed values.

    Each pass reads only the key and ``columns``, and rewrites only rows that had a missing target.
    Adds an ``imputed`` column with the number of values filled in each row.
    """
    numeric_df = materialize(_select_finite_values(rows, key, columns))
    complete_df = drop_incomplete_rows(numeric_df, targets)
    patch_df = numeric_df.filter(
        " OR ".join(f"{quoted(name)} IS NULL" for name in targets)
    )
    for target in targets:
        patch_df = materialize(patch_df)
        predictors = [name for name in columns if name != target]
        space = _FeatureSpace(
            complete_df.unionByName(patch_df), patch_df, target, predictors
        )
        estimates_df = add_knn_estimates(
            space.locate(patch_df), space.donors, target, space.scales, k, key
        )
        patch_df = select_columns(
            estimates_df,
            numeric_df.columns,
            {target: f"coalesce({quoted(target)}, estimate)"},
        )
    return fill_nulls_from_patch(
        nullify_non_finite(rows, targets), patch_df, key, targets, "imputed"
    )

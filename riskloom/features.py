"""Feature engineering: build the risk model's 100 features from enterprise records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskloom import enterprise
from riskloom.enterprise import (
    AMOUNT_COLUMNS,
    MAX_BINS_BY_COLUMN,
    TIME_COLUMNS,
    CODE_COLUMNS,
    MIN_BIN_ROWS,
    MISSING_TEXT,
    TEXT_COLUMNS,
)
from riskloom.functions.splits import modulo_fold_expr
from riskloom.functions.sql import with_columns, literal, select_columns, quoted
from riskloom.functions.values import count_commas, sum_columns
from riskloom.operators.derivation import (
    add_period_deltas,
    add_ratios,
    parse_time_columns,
)
from riskloom.operators.duplicates import without_negative_copies
from riskloom.operators.encoding import WOE_STATISTICS
from riskloom.operators.imputation import impute
from riskloom.operators.relational import (
    nullify_non_finite,
    union_train_test,
    split_train_test,
)
from riskloom.operators.scorecard import Scorecard, fit_scorecard, fit_scorecards
from riskloom.session import materialize

FEATURE_COLUMNS = (
    *AMOUNT_COLUMNS,
    *enterprise.DERIVED_COLUMNS,
    *(f"{name}_{statistic}" for name in TEXT_COLUMNS for statistic in WOE_STATISTICS),
    *enterprise.DELTA_COLUMNS,
)

NUM_FOLDS = 5
ID_FOLD_EXPR = modulo_fold_expr("id", NUM_FOLDS)


def get_record_columns(df: DataFrame) -> list[str]:
    """Return all column names except the key, the train/test flag and the label."""
    return [name for name in df.columns if name not in ("id", "is_train", "label")]


def get_feature_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the model input columns: ``FEATURE_COLUMNS`` and any other numeric record columns."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return tuple(name for name in get_record_columns(df) if name in numeric_cols)


def clean_amounts(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null."""
    return nullify_non_finite(df, AMOUNT_COLUMNS)


def deduplicate(train_df: DataFrame) -> DataFrame:
    """Clean the training rows, add ``group_size``, and drop negatives that have a duplicate."""
    return without_negative_copies(
        clean_amounts(train_df), get_record_columns(train_df)
    )


def deduplicate_train(enterprises_df: DataFrame) -> DataFrame:
    """Apply ``deduplicate`` to the training rows of a combined train/test DataFrame."""
    train_df, test_df = split_train_test(enterprises_df)
    return union_train_test(
        materialize(deduplicate(train_df).drop("group_size")), test_df
    )


def impute_capital(enterprises_df: DataFrame) -> DataFrame:
    """Impute missing capital by KNN on the tax columns, setting ``imputed`` to 1 on filled rows."""
    return impute(
        enterprises_df,
        ["capital"],
        enterprise.CAPITAL_AND_TAX_COLUMNS,
        enterprise.IMPUTATION_NEIGHBOURS,
    )


def derive_features(df: DataFrame) -> DataFrame:
    """Clean the amounts, replace ``scope`` with its comma count, and add the totals and ratios."""
    comma_count = count_commas("scope")
    exprs = {
        "scope": comma_count,
        "scope_count": comma_count,
        "total_tax": sum_columns(enterprise.TAX_COLUMNS),
    }
    return add_ratios(with_columns(clean_amounts(df), exprs), enterprise.RATIO_PAIRS)


def cast_to_categorical(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to string and replace nulls with the ``MISSING_TEXT`` category."""
    placeholder = literal(MISSING_TEXT)
    return with_columns(
        df,
        {name: f"coalesce(string({quoted(name)}), {placeholder})" for name in columns},
    )


def prepare_scorecard_inputs(derived_df: DataFrame) -> DataFrame:
    """Cast the code columns and ``scope`` to categories, and parse the time columns to numbers."""
    return parse_time_columns(
        cast_to_categorical(derived_df, (*CODE_COLUMNS, "scope")), TIME_COLUMNS
    )


def fit_enterprise_scorecard(inputs_df: DataFrame) -> Scorecard:
    """Fit a scorecard for the 14 text features on all labelled ``prepare_scorecard_inputs`` rows."""
    return fit_scorecard(inputs_df, MAX_BINS_BY_COLUMN, MIN_BIN_ROWS)


def fit_out_of_fold_scorecards(inputs_df: DataFrame) -> list[Scorecard]:
    """Fit one scorecard per fold, using only the labels of the other folds."""
    train_filters = [f"{ID_FOLD_EXPR} <> {fold}" for fold in range(NUM_FOLDS)]
    return fit_scorecards(inputs_df, MAX_BINS_BY_COLUMN, MIN_BIN_ROWS, train_filters)


def build_model_features(inputs_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Build ``FEATURE_COLUMNS`` from ``prepare_scorecard_inputs`` rows; other columns come first."""
    encoded_df = scorecard.encode(add_period_deltas(inputs_df))
    passthrough_cols = [
        name for name in encoded_df.columns if name not in FEATURE_COLUMNS
    ]
    return select_columns(encoded_df, [*passthrough_cols, *FEATURE_COLUMNS])

"""DuckDB reference queries for the derivation jobs."""

from riskloom.enterprise import BALANCE_PREFIXES, TIME_COLUMNS
from riskloom.plans.common_sql import (
    ENTERPRISES,
    TRAINING,
    clean_amounts_sql,
    derive_features_sql,
    render_each,
)

_CLOCK_TO_NUMBER = r"""CASE WHEN regexp_full_match({0}[:5], ' *[+-]?\d+ *: *[+-]?\d+ *')
                  THEN split_part({0}[:5], ':', 1)::INT * 60 + split_part({0}[:5], ':', 2)::INT
                  ELSE -1 END AS {0}"""

DELTA_COLUMNS = render_each("{0}_end - {0}_begin AS {0}_delta", BALANCE_PREFIXES)

DERIVED_TRAIN = f"SELECT * EXCLUDE (label), label FROM {derive_features_sql(TRAINING)}"

DERIVED_TEST = (
    f"SELECT * FROM {derive_features_sql(clean_amounts_sql('enterprise_test'))}"
)

CLOCK_NUMBERS = f"SELECT id, is_train, {render_each(_CLOCK_TO_NUMBER, TIME_COLUMNS)} FROM {ENTERPRISES}"

PERIOD_DELTAS = f"SELECT id, is_train, {DELTA_COLUMNS} FROM {ENTERPRISES}"

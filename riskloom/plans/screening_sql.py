"""DuckDB SQL reference queries for the screening jobs that do not need fitted bins."""

from riskloom.enterprise import AMOUNT_COLUMNS, DERIVED_COLUMNS
from riskloom.plans.common_sql import (
    ENTERPRISES,
    LABELLED,
    auc,
    unpivot_sql,
    clean_amounts_sql,
    correlation_sql,
    derive_features_sql,
)


def _pad_with_null_row(relation: str) -> str:
    """Append an all-null row so that every column is reported even when the table is empty."""
    return f"(FROM {relation} UNION ALL BY NAME SELECT NULL::BIGINT AS id)"


FEATURE_AUCS = f"""
WITH scores AS (
    SELECT name AS feature, value AS score, label
    FROM {unpivot_sql(_pad_with_null_row(derive_features_sql(LABELLED)), "label", (*AMOUNT_COLUMNS, *DERIVED_COLUMNS))}
), gaps AS (
    SELECT feature, count(label) - count(score) AS null_rows,
           count(*) FILTER (isinf(score)) AS infinite_rows
    FROM scores GROUP BY feature
)
SELECT feature, null_rows, infinite_rows, coalesce(positives, 0) AS positives,
       coalesce(negatives, 0) AS negatives, auc
FROM gaps LEFT JOIN {auc("(FROM scores WHERE score IS NOT NULL)", "feature")} USING (feature)
"""

_PAIRS = f"""(
    WITH amounts AS {unpivot_sql(_pad_with_null_row(clean_amounts_sql("enterprise_train")), "id", AMOUNT_COLUMNS)}
    SELECT x.name AS column_x, y.name AS column_y, x.place, x.place < y.place AS is_earlier,
           {correlation_sql("x.value", "y.value")}
    FROM amounts x JOIN amounts y ON x.id IS NOT DISTINCT FROM y.id GROUP BY ALL)"""

AMOUNT_CORRELATIONS = f"SELECT column_x, column_y, n, r FROM {_PAIRS}"

SCALED_STDDEVS = f"""
SELECT name AS column_name, stddev_pop(scaled) FILTER (is_train) AS std_train,
       stddev_pop(scaled) FILTER (NOT is_train) AS std_test,
       coalesce(std_train <= 0.01 AND std_test <= 0.01, false) AS dropped
FROM (SELECT *, (value - min(value) OVER w)
                / coalesce(nullif(max(value) OVER w - min(value) OVER w, 0), 1) AS scaled
      FROM {unpivot_sql(_pad_with_null_row(ENTERPRISES), "is_train", AMOUNT_COLUMNS)} WINDOW w AS (PARTITION BY name))
GROUP BY name
"""

COLLINEAR_AMOUNTS = f"""
SELECT column_y AS column_name, max(abs(r)) FILTER (is_earlier) AS max_abs_r,
       arg_min(column_x, place) FILTER (is_earlier AND abs(r) > 0.95) AS partner,
       partner IS NOT NULL AS dropped
FROM {_PAIRS} GROUP BY column_y
"""

"""DuckDB SQL reference queries for the encoding jobs that do not need fitted bins."""

from riskloom.enterprise import CODE_COLUMNS
from riskloom.plans.common_sql import ENTERPRISES, LABELLED, unpivot_sql, render_each

_LABEL_ENCODE = "(dense_rank() OVER (ORDER BY coalesce({0}, 'nan')) - 1)::INT AS {0}"

ENCODED_CODES = f"SELECT id, is_train, {render_each(_LABEL_ENCODE, CODE_COLUMNS)} FROM {ENTERPRISES}"

CATEGORY_WOE = f"""
WITH counts AS (
    SELECT name AS feature, coalesce(value, 'nan') AS feature_value,
           count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM {unpivot_sql(LABELLED, "label", CODE_COLUMNS)} GROUP BY ALL
), shares AS (
    SELECT *, 100 * (positives + 1) / sum(positives + 1) OVER (PARTITION BY feature) AS p,
              100 * (negatives + 1) / sum(negatives + 1) OVER (PARTITION BY feature) AS n
    FROM counts
)
SELECT feature, feature_value, positives, negatives, p - n AS efficiency,
       (positives + 1) / (positives + negatives + 2) AS rate, ln(p / n) AS woe,
       ln(p / n) * (p - n) AS iv
FROM shares
"""

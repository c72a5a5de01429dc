"""DuckDB SQL reference queries for the data quality jobs."""

from riskloom.enterprise import RECORD_COLUMNS
from riskloom.plans.common_sql import clean_amounts_sql

INPUT_CHECKS = """
SELECT 'train_without_label' AS check_name, count(*) AS checked,
       count(*) FILTER (id NOT IN (SELECT id FROM train_labels)) AS failures FROM enterprise_train
UNION ALL
SELECT 'train_null_scope', count(*), count(*) FILTER (scope IS NULL) FROM enterprise_train
UNION ALL
SELECT 'test_with_label', count(*), count(*) FILTER (id IN (SELECT id FROM train_labels))
FROM enterprise_test
UNION ALL
SELECT 'test_null_scope', count(*), count(*) FILTER (scope IS NULL) FROM enterprise_test
UNION ALL
SELECT 'label_without_row', count(*), count(*) FILTER (id NOT IN (SELECT id FROM enterprise_train))
FROM train_labels
UNION ALL
SELECT 'label_not_binary', count(*), count(*) FILTER (label IS NULL OR label NOT IN (0, 1))
FROM train_labels
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS missing, count(DISTINCT {name}) AS distinct_values
        FROM {clean_amounts_sql(table)}"""
    for table in ("enterprise_train", "enterprise_test")
    for name in RECORD_COLUMNS
)

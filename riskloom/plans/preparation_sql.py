"""DuckDB SQL reference queries for the data preparation jobs."""

from riskloom.enterprise import (
    AMOUNT_COLUMNS,
    CAPITAL_AND_TAX_COLUMNS,
    DERIVED_COLUMNS,
    RECORD_COLUMNS,
    TEXT_COLUMNS,
)
from riskloom.plans.common_sql import (
    ENTERPRISES,
    TRAINING,
    clean_amounts_sql,
    derive_features_sql,
    render_each,
)

_RECORD_COLUMNS = ", ".join(RECORD_COLUMNS)
_FILLED = f"""(
    SELECT id, {render_each("coalesce({0}, '-1') AS {0}", TEXT_COLUMNS)},
           {render_each("coalesce({0}, -1) AS {0}", AMOUNT_COLUMNS)}
    FROM {clean_amounts_sql("enterprise_train")})"""
_DEDUPLICATED = f"""(
    SELECT *, count(*) OVER (PARTITION BY {_RECORD_COLUMNS}) AS group_size FROM {TRAINING}
    QUALIFY group_size = 1 OR label IS DISTINCT FROM 0)"""
_MEDIAN_FILLED = f"""(
    SELECT * REPLACE ({render_each("coalesce({0}, median({0}) OVER ()) AS {0}", CAPITAL_AND_TAX_COLUMNS)})
    FROM {_DEDUPLICATED})"""
_Z_SCORE = """if(min({0}) OVER () = max({0}) OVER (), {0} * 0,
                 ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ()) AS {0}"""
_MINMAX_SCALE = """if(min({0}) OVER () = max({0}) OVER (), {0} * 0,
                   ({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER ())) AS {0}"""

STACKED_ROWS = f"""
SELECT id, is_train, if(is_train, label, NULL) AS label, {_RECORD_COLUMNS}
FROM {ENTERPRISES} LEFT JOIN train_labels USING (id)
"""

FILLED_LABEL_ROWS = f"SELECT id, label, {_RECORD_COLUMNS} FROM train_labels LEFT JOIN {_FILLED} USING (id)"

COMPLETENESS = f"""
SELECT id, is_train, {render_each("({0} IS NULL)::INT", CAPITAL_AND_TAX_COLUMNS, " + ")} AS missing_count,
       CASE WHEN capital IS NULL THEN 'recipient'
            WHEN missing_count = 0 THEN 'complete' ELSE 'partial' END AS subset
FROM {ENTERPRISES}
"""

DEDUPLICATED_ROWS = f"SELECT id, label, group_size FROM {_DEDUPLICATED}"

CONSISTENT_GROUPS = f"""
SELECT {_RECORD_COLUMNS}, min(l.label) AS label, count(*) AS group_size
FROM {_FILLED} JOIN train_labels l USING (id) WHERE l.label IN (0, 1)
GROUP BY {_RECORD_COLUMNS} HAVING count(DISTINCT l.label) = 1
"""

CLEANED_FEATURES = f"""
SELECT id, label, {", ".join((*CAPITAL_AND_TAX_COLUMNS, *DERIVED_COLUMNS))} FROM {derive_features_sql(_MEDIAN_FILLED)}
"""

Z_SCORES = f"SELECT id, is_train, {render_each(_Z_SCORE, CAPITAL_AND_TAX_COLUMNS)} FROM {ENTERPRISES}"

MINMAX_SCALED = f"SELECT id, is_train, {render_each(_MINMAX_SCALE, AMOUNT_COLUMNS)} FROM {ENTERPRISES}"

UNLABELLED_RECORDS = (
    f"SELECT id, {_RECORD_COLUMNS} FROM {TRAINING} WHERE (label IN (0, 1)) IS NOT TRUE"
)

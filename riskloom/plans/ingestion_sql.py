"""DuckDB reference queries for the ingestion jobs."""

from collections.abc import Sequence

from riskloom.enterprise import AMOUNT_COLUMNS, RECORD_COLUMNS, TEXT_COLUMNS
from riskloom.plans.common_sql import clean_amounts_sql, render_each, ratio_sql

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_UNQUOTE = """if({0} LIKE '"%', replace({0}[2:-2], '""', '"'), {0}) AS {0}"""
_NULLIFY_MISSING = (
    "if({0} IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, {0}) AS {0}"
)
_INVALID_AMOUNT = r"""WHEN NOT regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    OR {0} IS NOT NULL AND isfinite(try_cast({0} AS DOUBLE)) IS NOT TRUE THEN '{0}'"""


def validate_lines_sql(columns: Sequence[str]) -> str:
    """Build a subquery that parses the archived CSV lines and adds any rejection ``reason``.

    ``columns`` lists the fields in the order they appear in each line.
    """
    return rf"""(
    WITH split AS (
        SELECT *, regexp_full_match(line, '{",".join([_FIELD_PATTERN] * len(columns))}') AS has_layout,
               unnest(regexp_extract(
                   line, '^{",".join([_FIELD_PATTERN] * len(columns))}$', {list(columns)}))
        FROM csv_lines WHERE line_no <> 1
    ), unquoted AS (SELECT * REPLACE ({render_each(_UNQUOTE, columns)}) FROM split
    ), present AS (SELECT * REPLACE ({render_each(_NULLIFY_MISSING, columns)}) FROM unquoted)
    SELECT *, CASE {render_each(_INVALID_AMOUNT, AMOUNT_COLUMNS, " ")} END AS bad_amount,
           CASE WHEN line IS NULL OR line = '' THEN 'blank'
                WHEN NOT has_layout THEN 'layout'
                WHEN try_cast(id AS BIGINT) IS NULL OR NOT regexp_full_match(id, '[+-]?\d+')
                    THEN 'id'
                WHEN bad_amount IS NOT NULL THEN 'amount' END AS reason
    FROM present
)"""


VALIDATED_LINES = validate_lines_sql(("id", *RECORD_COLUMNS))

TYPED_RECORD = f"id::BIGINT AS id, {', '.join(TEXT_COLUMNS)}, {render_each('{0}::DOUBLE AS {0}', AMOUNT_COLUMNS)}"

ACCEPTED_ROWS = (
    f"SELECT file_name, {TYPED_RECORD} FROM {VALIDATED_LINES} WHERE reason IS NULL"
)

REJECTED_LINES = f"""
SELECT line_id, file_name, line_no, reason, if(reason = 'amount', bad_amount, NULL) AS column_name
FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

ROUND_TRIP_RECORDS = f"""
SELECT * REPLACE ({render_each("nullif({0}, '') AS {0}", TEXT_COLUMNS)}), {ratio_sql("investment", "capital")}
FROM {clean_amounts_sql("enterprise_test")}
"""

"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from riskloom.enterprise import AMOUNT_COLUMNS, RATIO_PAIRS, TAX_COLUMNS


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


FINITE_OR_NULL = "CASE WHEN isfinite({0}) THEN {0} END AS {0}"


def clean_amounts_sql(table: str) -> str:
    """Build a subquery that replaces NaN and infinite amounts with null."""
    return f"(SELECT * REPLACE ({render_each(FINITE_OR_NULL, AMOUNT_COLUMNS)}) FROM {table})"


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build a ratio column where division by zero gives signed infinity, and 0/0 gives null."""
    return f"""CASE WHEN {denominator} <> 0 THEN {numerator} / {denominator}
                    WHEN {denominator} = 0 AND {numerator} > 0 THEN 'inf'::DOUBLE
                    WHEN {denominator} = 0 AND {numerator} < 0 THEN '-inf'::DOUBLE END AS {numerator}_per_{denominator}"""


def derive_features_sql(relation: str) -> str:
    """Build a subquery that adds the scope count, total tax and ratios to cleaned records."""
    comma_count = "(len(string_split(scope, ',')) - 1)::INT"
    return f"""(
        SELECT *, {", ".join(ratio_sql(*pair) for pair in RATIO_PAIRS)}
        FROM (SELECT * REPLACE ({comma_count} AS scope), {comma_count} AS scope_count,
                     {" + ".join(TAX_COLUMNS)} AS total_tax
              FROM {relation}))"""


def auc(relation: str, group_by: str) -> str:
    """Build a subquery of per-group class counts and rank-sum AUC of ``score`` vs. ``label``."""
    return f"""(
        SELECT {group_by}, count(*) FILTER (label = 1) AS positives,
               count(*) FILTER (label = 0) AS negatives,
               (sum(mid_rank * label) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
              FROM {relation})
        GROUP BY {group_by})"""


def correlation_sql(x: str, y: str) -> str:
    """Build the count ``n`` and Pearson ``r`` aggregates over rows where neither value is null."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""count(*) {non_null_filter} AS n,
        CASE WHEN min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter}
             THEN corr({x}, {y}) END AS r"""


def unpivot_sql(relation: str, id_cols: str, value_cols: Iterable[str]) -> str:
    """Build a subquery that unpivots columns into ``name``, ``place`` (position) and ``value``."""
    selects = (
        f"SELECT {id_cols}, '{name}' AS name, {position} AS place, {name} AS value FROM source"
        for position, name in enumerate(value_cols)
    )
    return (
        f"(WITH source AS MATERIALIZED (FROM {relation}) {' UNION ALL '.join(selects)})"
    )


TRAINING = (
    f"(FROM {clean_amounts_sql('enterprise_train')} LEFT JOIN train_labels USING (id))"
)
LABELLED = f"(FROM {TRAINING} WHERE label IN (0, 1))"
ENTERPRISES = clean_amounts_sql(
    """(SELECT id, true AS is_train, * EXCLUDE (id) FROM enterprise_train
        UNION ALL BY NAME SELECT *, false AS is_train FROM enterprise_test)"""
)
LATEST_FILINGS = f"""(
    FROM {clean_amounts_sql("enterprise_filings")}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY filed_at DESC NULLS LAST, filing_id DESC) = 1
)"""

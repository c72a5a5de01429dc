"""DuckDB SQL reference queries for the jobs that use saved models."""

from riskloom.enterprise import AMOUNT_COLUMNS
from riskloom.plans.common_sql import LABELLED, auc, clean_amounts_sql, render_each
from riskloom.plans.ingestion_sql import VALIDATED_LINES, TYPED_RECORD


def margins(relation: str) -> str:
    """Build SQL that traverses the trees to get the ``margin`` per id, model and ``round_no``."""
    feature_value_expr = f"CASE n.feature {render_each("WHEN '{0}' THEN r.{0}", AMOUNT_COLUMNS, ' ')} END"
    return f"""(
        WITH RECURSIVE records AS MATERIALIZED (FROM {relation}), walk(id, model, tree, node) AS (
            SELECT id, model, tree, node FROM records JOIN tree_nodes ON node = 0
            UNION ALL
            SELECT id, model, tree,
                   if(coalesce({feature_value_expr} < threshold, missing_left), left_node, right_node)
            FROM walk JOIN tree_nodes n USING (model, tree, node) JOIN records r USING (id)
            WHERE NOT is_leaf
        )
        SELECT id, model, tree AS round_no,
               sum(leaf_value) OVER (PARTITION BY id, model ORDER BY tree) AS margin
        FROM walk JOIN tree_nodes USING (model, tree, node) WHERE is_leaf)"""


def mean_probability(relation: str) -> str:
    """Build SQL for each id's mean ``score`` across models, using all of their trees."""
    return f"""(
        SELECT id, avg(1 / (1 + exp(-total))) AS score
        FROM (SELECT id, arg_max(margin, round_no) AS total
              FROM {margins(relation)} GROUP BY id, model)
        GROUP BY id)"""


_VALIDATION_SCORES = f"""(
    SELECT model, round_no, margin AS score, label
    FROM {margins(LABELLED)} JOIN train_labels USING (id))"""
_LATEST_VALID_LINES = f"""(
    SELECT {TYPED_RECORD} FROM {VALIDATED_LINES} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id::BIGINT ORDER BY file_name DESC, line_no DESC) = 1
    )"""

MODEL_SCORES = f"""
SELECT id, model, total AS margin, 1 / (1 + exp(-total)) AS score,
       1 / (1 + exp(-early)) AS score_early
FROM (SELECT id, model, arg_max(margin, round_no) AS total,
             arg_max(margin, round_no) FILTER (round_no <= 20) AS early
      FROM {margins(clean_amounts_sql("enterprise_test"))} GROUP BY id, model)
"""

AUC_BY_ROUND = f"""
WITH areas AS (
    SELECT *, max(auc) OVER (PARTITION BY model ORDER BY round_no) AS peak
    FROM (SELECT DISTINCT model, tree AS round_no FROM tree_nodes)
    LEFT JOIN {auc(_VALIDATION_SCORES, "model, round_no")} USING (model, round_no)
), traces AS (
    SELECT model, round_no, auc, min(round_no) OVER (PARTITION BY model, peak) AS best_round
    FROM areas
)
SELECT * FROM traces
QUALIFY coalesce(
    round_no <= min(round_no) FILTER (round_no = best_round + 500) OVER (PARTITION BY model), true)
"""

SAVED_ENSEMBLE_SCORES = f"""
WITH best AS (
    SELECT model, arg_max(best_round, round_no) AS cut FROM ({AUC_BY_ROUND}) GROUP BY model
),
scores AS (
    SELECT id, model, 1 / (1 + exp(-margin)) AS score
    FROM {margins(clean_amounts_sql("enterprise_test"))} JOIN best USING (model) WHERE round_no = cut
)
SELECT id, avg(scaled) AS label
FROM (SELECT id, (score - min(score) OVER w)
                 / coalesce(nullif(max(score) OVER w - min(score) OVER w, 0), 1) AS scaled
      FROM scores WINDOW w AS (PARTITION BY model))
GROUP BY id
"""

SPLIT_COUNTS = """
SELECT model, feature, count(*) AS splits,
       row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, feature)::INT AS place
FROM tree_nodes WHERE NOT is_leaf GROUP BY model, feature QUALIFY place <= 50
"""

DELIVERED_SCORES = (
    f"SELECT id, score AS label FROM {mean_probability(_LATEST_VALID_LINES)}"
)

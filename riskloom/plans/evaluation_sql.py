"""DuckDB reference queries for the evaluation jobs."""

from riskloom.plans.common_sql import auc

_VALID_PREDICTIONS = """(
    SELECT DISTINCT id, cell, fold, score, label FROM fold_scores JOIN train_labels USING (id)
    WHERE isfinite(score) AND label IN (0, 1))"""
_WITH_INDUSTRY = f"""(
    SELECT cell, coalesce(industry_code, 'nan') AS industry_code, score, label
    FROM {_VALID_PREDICTIONS} JOIN enterprise_train USING (id))"""

ROC_POINTS = f"""
SELECT DISTINCT cell, score AS threshold,
       (sum(label) OVER above)::BIGINT AS true_positives,
       (sum(1 - label) OVER above)::BIGINT AS false_positives,
       sum(label) OVER above / nullif(sum(label) OVER (PARTITION BY cell), 0) AS tpr,
       sum(1 - label) OVER above / nullif(sum(1 - label) OVER (PARTITION BY cell), 0) AS fpr
FROM {_VALID_PREDICTIONS} WINDOW above AS (PARTITION BY cell ORDER BY score DESC)
"""

FOLD_AUCS = f"""
SELECT cell, fold, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM (SELECT DISTINCT cell, fold FROM fold_scores)
LEFT JOIN {auc(_VALID_PREDICTIONS, "cell, fold")} USING (cell, fold)
"""

CELL_AUCS = f"SELECT * FROM {auc(_VALID_PREDICTIONS, 'cell')}"

RANKED_CELLS = f"""
WITH means AS (
    SELECT cell::INT AS cell, count(auc)::INT AS folds, avg(auc) AS mean_auc
    FROM range(1, 37) grid(cell) LEFT JOIN ({FOLD_AUCS}) USING (cell) GROUP BY cell
)
SELECT cell, [60, 70, 80][(cell - 1) // 12 + 1] AS max_bin,
       [0.008, 0.01, 0.013][(cell - 1) // 4 % 3 + 1]::DOUBLE AS learning_rate,
       [0.8, 1, 1.5, 2][(cell - 1) % 4 + 1]::DOUBLE AS l2, folds, mean_auc,
       cell IS NOT DISTINCT FROM (
           SELECT max(cell) FROM means WHERE mean_auc >= (SELECT max(mean_auc) FROM means) - 1e-12
       ) AS is_best
FROM means
"""

INDUSTRY_AUCS = f"SELECT * FROM {auc(_WITH_INDUSTRY, 'cell, industry_code')}"

BLEND_AUCS = f"""
WITH usable AS {_VALID_PREDICTIONS}, scores AS (
    SELECT o.cell, o.label, unnest(['base', 'other', 'blend']) AS kind,
           unnest([b.score, o.score, 0.55::DOUBLE * b.score + 0.45::DOUBLE * o.score]) AS score
    FROM usable o JOIN usable b USING (id) WHERE b.cell = 20 AND o.cell <> 20
)
SELECT cell, max(positives + negatives) AS n, max(auc) FILTER (kind = 'base') AS auc_base,
       max(auc) FILTER (kind = 'other') AS auc_other, max(auc) FILTER (kind = 'blend') AS auc_blend
FROM {auc("scores", "cell, kind")} GROUP BY cell
"""

"""DuckDB SQL reference queries for the score comparison, blending and export jobs."""

from riskloom.plans.common_sql import FINITE_OR_NULL, correlation_sql

_MEAN_SCORE = (
    "(SELECT id, avg(label) FILTER (isfinite(label)) AS score FROM {0} GROUP BY id)"
)
_MEMBER_SCORES = (
    f"(SELECT DISTINCT id, model, {FINITE_OR_NULL.format('score')} FROM member_scores)"
)

ALIGNED_SCORES = """
SELECT c.id, if(isfinite(a.label), a.label, NULL) AS score_a,
       if(isfinite(b.label), b.label, NULL) AS score_b,
       if(isfinite(c.label), c.label, NULL) AS score_c
FROM scores_c c LEFT JOIN scores_b b ON b.id = c.id LEFT JOIN scores_a a ON a.id = b.id
"""

ALIGNED_SCORES_PREVIEW = (
    f"SELECT * FROM ({ALIGNED_SCORES}) ORDER BY ALL NULLS FIRST LIMIT 5"
)

SCORE_CORRELATIONS = f"WITH aligned AS ({ALIGNED_SCORES}) " + " UNION ALL ".join(
    f"""SELECT '{x}' AS model_x, '{y}' AS model_y, {correlation_sql(f"score_{x}", f"score_{y}")}
        FROM aligned"""
    for x in "abc"
    for y in "abc"
)

BLENDED_SCORES = f"""
SELECT id, 0.55::DOUBLE * a.score + 0.45::DOUBLE * b.score AS label
FROM {_MEAN_SCORE.format("scores_b")} b LEFT JOIN {_MEAN_SCORE.format("scores_a")} a USING (id)
"""

SUBMISSION = f"""
SELECT id, score AS label FROM enterprise_test LEFT JOIN {_MEAN_SCORE.format("scores_a")} USING (id)
"""

ENSEMBLE_MEANS = f"""
SELECT id, count(scaled)::INT AS models, avg(scaled) AS label
FROM (SELECT id, (score - min(score) OVER w)
                 / coalesce(nullif(max(score) OVER w - min(score) OVER w, 0), 1) AS scaled
      FROM {_MEMBER_SCORES} WINDOW w AS (PARTITION BY model))
GROUP BY id
"""

MEMBER_CORRELATIONS = f"""
WITH members AS {_MEMBER_SCORES}, models AS (SELECT DISTINCT model FROM member_scores)
SELECT model_x, model_y, coalesce(n, 0) AS n, r
FROM (SELECT x.model AS model_x, y.model AS model_y
      FROM models x JOIN models y ON x.model < y.model)
LEFT JOIN (SELECT x.model AS model_x, y.model AS model_y, {correlation_sql("x.score", "y.score")}
           FROM members x JOIN members y USING (id) GROUP BY ALL) USING (model_x, model_y)
"""

"""DuckDB reference queries for the imputation jobs. Donors are found by brute-force search."""

from riskloom.enterprise import AMOUNT_COLUMNS, CAPITAL_AND_TAX_COLUMNS, TAX_COLUMNS
from riskloom.plans.common_sql import ENTERPRISES, render_each

_COMPLETE_CASES = f"(FROM {ENTERPRISES} WHERE {render_each('{0} IS NOT NULL', CAPITAL_AND_TAX_COLUMNS, ' AND ')})"
_STDDEVS = render_each("coalesce(nullif(stddev_pop({0}), 0), 1) AS {0}", TAX_COLUMNS)
_SQUARED_DISTANCE = render_each(
    "coalesce(pow((r.{0} - d.{0}) / (SELECT {0} FROM units), 2), 0)", TAX_COLUMNS, " + "
)
_NEAREST = f"""LATERAL (
    SELECT d.id AS donor_id, d.capital AS donor_capital, {_SQUARED_DISTANCE} AS squared
    FROM donors d ORDER BY squared, d.id LIMIT 35)"""
_CAPITAL_DONORS = f"""(
    WITH units AS (SELECT {_STDDEVS} FROM {ENTERPRISES}), donors AS {_COMPLETE_CASES}
    SELECT r.id, donor_id, donor_capital, sqrt(squared) AS distance
    FROM (SELECT id, {render_each("coalesce({0}, median({0}) OVER ()) AS {0}", TAX_COLUMNS)}
          FROM {ENTERPRISES} WHERE capital IS NULL) r, {_NEAREST})"""

MEDIAN_FILLED = f"""
SELECT id, is_train, {render_each("coalesce({0}, median({0}) OVER ()) AS {0}", AMOUNT_COLUMNS)} FROM {ENTERPRISES}
"""

NEAREST_DONORS = f"SELECT id, donor_id, distance FROM {_CAPITAL_DONORS}"

IMPUTED_CAPITAL = f"""
SELECT id, is_train, coalesce(capital, estimate) AS capital, estimate IS NOT NULL AS imputed
FROM {ENTERPRISES}
LEFT JOIN (SELECT id, avg(donor_capital) AS estimate FROM {_CAPITAL_DONORS} GROUP BY id) USING (id)
"""

IMPUTATION_ERRORS = f"""
WITH donors AS (FROM {_COMPLETE_CASES} WHERE id % 5 <> 0),
held AS (FROM {_COMPLETE_CASES} WHERE id % 5 = 0),
units AS (SELECT {_STDDEVS} FROM donors),
errors AS (
    SELECT estimate - capital AS by_donors,
           (SELECT median(capital) FROM donors) - capital AS by_median
    FROM held LEFT JOIN (SELECT r.id, avg(donor_capital) AS estimate
                         FROM held r, {_NEAREST} GROUP BY r.id) USING (id)
)
SELECT 'knn' AS method, count(*) AS held_out, avg(abs(by_donors)) AS mae,
       sqrt(avg(by_donors * by_donors)) AS rmse FROM errors
UNION ALL
SELECT 'median', count(*), avg(abs(by_median)), sqrt(avg(by_median * by_median)) FROM errors
"""

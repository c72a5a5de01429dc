"""DuckDB reference queries for the streaming jobs' expected output once all input is processed."""

from riskloom.enterprise import DERIVED_COLUMNS
from riskloom.plans.common_sql import (
    LATEST_FILINGS,
    clean_amounts_sql,
    derive_features_sql,
)
from riskloom.plans.derivation_sql import DELTA_COLUMNS
from riskloom.plans.ingestion_sql import VALIDATED_LINES
from riskloom.plans.scorecards_sql import CATEGORY_WOE
from riskloom.plans.scoring_sql import mean_probability

FILE_COUNTS = f"""
SELECT file_name, count(*) - count(reason) AS accepted, count(reason) AS rejected,
       count(DISTINCT try_cast(id AS BIGINT)) FILTER (reason IS NULL) AS distinct_ids
FROM {VALIDATED_LINES} WHERE line <> '' GROUP BY file_name
"""

FILING_FEATURES = f"""
SELECT DISTINCT filing_id, id, {", ".join(DERIVED_COLUMNS)}, {DELTA_COLUMNS}
FROM {derive_features_sql(clean_amounts_sql("enterprise_filings"))}
"""

CURRENT_SCORES = f"""
SELECT id, filing_id, score FROM {LATEST_FILINGS} JOIN {mean_probability(LATEST_FILINGS)} USING (id)
"""

INDUSTRY_WOE = f"""
SELECT feature_value AS industry_code, * EXCLUDE (feature, feature_value)
FROM ({CATEGORY_WOE}) WHERE feature = 'industry_code'
"""

"""DuckDB reference queries for the filing jobs."""

from riskloom.enterprise import CAPITAL_AND_TAX_COLUMNS, RECORD_COLUMNS
from riskloom.plans.common_sql import LATEST_FILINGS, clean_amounts_sql, render_each

_LATEST_VALUE = """first({0} ORDER BY filed_at DESC NULLS LAST, filing_id DESC)
                   FILTER ({0} IS NOT NULL) AS {0}"""

PATCHED_AMOUNTS = f"""
SELECT id, {render_each("coalesce(t.{0}, f.{0}) AS {0}", CAPITAL_AND_TAX_COLUMNS)},
       {render_each("(t.{0} IS NULL AND f.{0} IS NOT NULL)::INT", CAPITAL_AND_TAX_COLUMNS, " + ")} AS patched
FROM {clean_amounts_sql("enterprise_test")} t
LEFT JOIN (SELECT id, {render_each(_LATEST_VALUE, CAPITAL_AND_TAX_COLUMNS)}
           FROM {clean_amounts_sql("enterprise_filings")} GROUP BY id) f USING (id)
"""

MERGED_RECORDS = f"""
SELECT id, filing_id, if(id IN (SELECT id FROM enterprise_test), 'updated', 'inserted') AS outcome,
       {", ".join(RECORD_COLUMNS)}
FROM {LATEST_FILINGS}
UNION ALL
SELECT id, NULL, 'kept', {", ".join(RECORD_COLUMNS)}
FROM {clean_amounts_sql("enterprise_test")} ANTI JOIN enterprise_filings USING (id)
"""

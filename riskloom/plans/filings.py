"""Jobs that update the enterprises to be scored from their later filings."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.enterprise import (
    CAPITAL_AND_TAX_COLUMNS,
    LATEST_FILING_ORDER,
    RECORD_COLUMNS,
)
from riskloom.features import clean_amounts
from riskloom.functions.sql import aggregate, format_identifiers, select_columns
from riskloom.operators.relational import (
    nullify_non_finite,
    get_latest_records,
    get_latest_non_null_values,
    fill_nulls_from_patch,
)
from riskloom.sources.inputs import read_input
from riskloom.sources.outputs import OutputPublisher
from riskloom.sources.store import KeyedTable


def patch_amounts(records_df: DataFrame, filings_df: DataFrame) -> DataFrame:
    """Fill missing capital and taxes with the latest non-null values from the filings.

    The ``patched`` column counts the values filled in each row.
    """
    patch_df = get_latest_non_null_values(
        clean_amounts(filings_df), "id", CAPITAL_AND_TAX_COLUMNS, LATEST_FILING_ORDER
    )
    records_df = nullify_non_finite(records_df, CAPITAL_AND_TAX_COLUMNS)
    return fill_nulls_from_patch(
        records_df, patch_df, "id", CAPITAL_AND_TAX_COLUMNS, "patched"
    )


def patch_missing_amounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing capital and taxes in a persisted copy of the test table from the filings.

    The first run creates the copy. Existing values are never overwritten, so a rerun patches
    nothing.
    """
    target_table = OutputPublisher(spark, out_dir).table("test_patched")
    records_df = (
        target_table.read()
        if target_table.exists()
        else read_input(spark, data_dir, "enterprise_test")
    )
    patched_df = patch_amounts(
        records_df, read_input(spark, data_dir, "enterprise_filings")
    )
    target_table.replace(patched_df.drop("patched"))
    return select_columns(patched_df, ("id", *CAPITAL_AND_TAX_COLUMNS, "patched"))


class _LatestRecords(KeyedTable):
    """Keeps the latest record per id. ``is_original`` is true if any version of the id had it."""

    def resolve(self, history_df: DataFrame) -> DataFrame:
        record_cols = format_identifiers(
            history_df.drop(self.key, "is_original").columns
        )
        latest_expr = f"max_by(struct({record_cols}), struct({format_identifiers(self.newest_by)}))"
        agg_exprs = {"newest": latest_expr, "is_original": "bool_or(is_original)"}
        return aggregate(history_df, [self.key], agg_exprs).select(
            self.key, "newest.*", "is_original"
        )


class EnterpriseTable:
    """Persisted table of the enterprises to be scored, with the latest record for each."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = _LatestRecords(spark, path, "id", LATEST_FILING_ORDER)

    def start_from(self, records_df: DataFrame) -> None:
        """Initialize the table if it does not exist. Any filing supersedes an initial record."""
        if not self.table.exists():
            initial_metadata = {
                "filing_id": "bigint(NULL)",
                "filed_at": "CAST(NULL AS TIMESTAMP_NTZ)",
                "is_original": "true",
            }
            self.table.replace(
                select_columns(
                    clean_amounts(records_df), ("id", *RECORD_COLUMNS), initial_metadata
                )
            )

    def merge(self, filings_df: DataFrame) -> None:
        """Upsert a batch without reading the table; stale and duplicate filings drop on read."""
        latest_df = get_latest_records(
            clean_amounts(filings_df), "id", LATEST_FILING_ORDER
        )
        columns = ("id", *RECORD_COLUMNS, "filing_id", "filed_at")
        self.table.upsert(select_columns(latest_df, columns, {"is_original": "false"}))

    def read(self) -> DataFrame:
        """Return every enterprise with its merge ``outcome`` and source ``filing_id``."""
        outcome_expr = {
            "outcome": "IF(is_original, nvl2(filing_id, 'updated', 'kept'), 'inserted')"
        }
        return select_columns(
            self.table.read(),
            ("id", "filing_id", "outcome", *RECORD_COLUMNS),
            outcome_expr,
        )


def upsert_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all filings into the test table, in monthly batches by ``received_at``."""
    filings_df = read_input(spark, data_dir, "enterprise_filings")
    enterprise_table = EnterpriseTable(
        spark, OutputPublisher(spark, out_dir).path("register")
    )
    enterprise_table.start_from(read_input(spark, data_dir, "enterprise_test"))
    months_df = filings_df.selectExpr(
        "string(trunc(date(received_at), 'month'))"
    ).distinct()
    for (first_day,) in sorted(months_df.collect()):
        month_start = f"TIMESTAMP_NTZ '{first_day}'"
        month_filter = f"received_at >= {month_start} AND received_at < {month_start} + INTERVAL 1 MONTH"
        enterprise_table.merge(filings_df.filter(month_filter))
    return enterprise_table.read()

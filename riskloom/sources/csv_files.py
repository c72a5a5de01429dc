"""UTF-8 CSV I/O with headers: staged tables, score files and tables with source column names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom import enterprise
from riskloom.functions.sql import format_literals, select_columns, quoted
from riskloom.sources import files
from riskloom.sources.store import COMMIT_MARKER, mark_complete, read_committed_schema

# Strings treated as null in source files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

SCORE_FILE_SCHEMA = "ID BIGINT, Label DOUBLE"

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_END = "\n"


def write_csv(df: DataFrame, directory: str) -> None:
    """Write one file per partition to a new directory. Empty strings are written like nulls."""
    df.write.options(**_CSV_OPTIONS, emptyValue="", lineSep=_LINE_END).csv(directory)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str, **options
) -> DataFrame:
    """Read CSV files by column position, with or without a BOM, failing on malformed values.

    Strings may contain line breaks, so files are splittable only if there are no string columns.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_strings = any(
        field.dataType.simpleString() == "string" for field in struct_type
    )
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=has_strings, mode="FAILFAST")
    return reader.options(**options).csv(paths, struct_type)


class CsvTable:
    """A directory of CSV files that exposes only the last committed write to readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """Read the table using the schema it was written with."""
        schema = read_committed_schema(self.spark, self.path)
        return read_csv(self.spark, self.path, schema, lineSep=_LINE_END)

    def replace(self, df: DataFrame) -> "CsvTable":
        """Overwrite the table with ``df``. Raise if the directory contains unmanaged files."""
        names = {
            path.rpartition("/")[2]
            for path in files.glob_paths(self.spark, f"{self.path}/*")
        }
        is_managed = COMMIT_MARKER in names and all(
            name.startswith(("part-", "_", ".")) for name in names
        )
        if names and not is_managed:
            raise FileExistsError(
                f"{self.path} holds files that were not published there"
            )

        def write_staged(staging_dir: str) -> None:
            write_csv(df, staging_dir)
            mark_complete(df, staging_dir)

        files.replace_with_backup(self.spark, self.path, write_staged)
        return self


def read_score_file(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``ID,Label`` files as ``(id, label)``, failing on any other header."""
    return read_csv(spark, paths, SCORE_FILE_SCHEMA, enforceSchema=False).toDF(
        "id", "label"
    )


def publish_scores(scores_df: DataFrame, path: str) -> DataFrame:
    """Publish ``(id, label)`` as ``ID,Label`` files and read them back."""
    CsvTable(scores_df.sparkSession, path).replace(
        scores_df.selectExpr("id AS ID", "label AS Label")
    )
    return read_score_file(scores_df.sparkSession, path)


def table_name(source_name: str) -> str:
    """Map a source column name to its canonical name, keeping unknown names and balance prefixes."""
    name = source_name.removeprefix("\N{BYTE ORDER MARK}").strip('"')
    for period_marker, suffix in enterprise.SOURCE_PERIOD_SUFFIX_MAP.items():
        if period_marker in name:
            prefix = name.replace(period_marker, "").strip("_")
            return enterprise.SOURCE_PREFIX_MAP.get(prefix, prefix) + suffix
    return enterprise.SOURCE_COLUMN_MAP.get(name, name)


def read_source_csv(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    """Read a source CSV by header, in any column order, and apply the canonical column names.

    Columns not in ``column_types`` are treated as amounts and cast to double. The read fails if a
    value is neither castable nor a null token, or if headers differ between files. Large files are
    split across tasks unless an initial scan finds a line break inside a quoted field.
    """
    has_unclosed_quote = """regexp_count(value, '"') % 2 = 1"""
    is_multiline = not spark.read.text(path).filter(has_unclosed_quote).isEmpty()
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=is_multiline, enforceSchema=False
    ).csv(path)
    raw_df = raw_df.toDF(*map(table_name, raw_df.columns))
    cast_exprs = {
        name: f"CAST({nullify_missing_text(quoted(name))} AS {column_types.get(name, 'double')})"
        for name in raw_df.columns
    }
    return select_columns(raw_df, (), cast_exprs)


def nullify_missing_text(expr: str) -> str:
    """Wrap a SQL string expression so that null tokens evaluate to NULL."""
    return f"IF({expr} IN ({format_literals(NULL_TOKENS)}), NULL, {expr})"

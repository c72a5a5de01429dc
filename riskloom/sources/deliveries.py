"""Parsing and validation of delivered CSV files, in which any line may be malformed.

Spark's CSV reader skips blank lines and tolerates malformed quoting, so deliveries are read as
text and validated line by line with SQL expressions. Every line after the header is either
accepted or rejected with a reason. Fields are mapped to columns by each file's own header, whose
Chinese names (see ``build_source_header``) are replaced with the canonical column names.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from riskloom.enterprise import (
    AMOUNT_COLUMNS,
    RECORD_COLUMNS,
    SOURCE_COLUMN_MAP,
    SOURCE_PERIOD_SUFFIX_MAP,
    SOURCE_PREFIX_MAP,
    TEXT_COLUMNS,
)
from riskloom.functions.sql import INFINITY, literal, format_literals, select_columns
from riskloom.operators.lookup import lookup_join
from riskloom.sources.csv_files import nullify_missing_text

LINES_PER_PART = 50_000
LINE_SCHEMA = """path STRING, file_name STRING,
    position STRUCT<part INT, start LONG, number LONG>, line STRING"""
IS_HEADER = "position.start = 0 AND position.number = 1"

_COLUMNS = ("id", *RECORD_COLUMNS)
_FIELD_PATTERN = r"""r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'"""
_UNQUOTED = (
    """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
)
_INTEGER_PATTERN = r"r'\A[+-]?[0-9]++\z'"
_DECIMAL_PATTERN = r"r'\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
_PART_PATH_PATTERN = r"r'/delivery=([^/]+)/part=([0-9]+)/[^/]+\z'"
_DEFAULT_PARTITION = "'__HIVE_DEFAULT_PARTITION__'"


def build_source_header() -> str:
    """Build a delivery's header line from the source names of the id and record columns."""
    mapped_columns = (
        source_name
        for source_name, name in SOURCE_COLUMN_MAP.items()
        if name != "label"
    )
    balance_columns = (
        prefix + period
        for prefix in SOURCE_PREFIX_MAP
        for period in SOURCE_PERIOD_SUFFIX_MAP
    )
    return ",".join([*mapped_columns, *balance_columns])


def restore_files(
    archive_df: DataFrame, directory: str, header: str = build_source_header()
) -> None:
    """Write archived ``(file_name, line_no, line)`` rows to a new directory as CSV files.

    Output is partitioned as ``delivery=NAME/part=N/``. Large deliveries are split into parts so
    that no single task writes a whole one. Every part starts with ``header``, which replaces the
    archived first line.
    """
    partition_cols = ["delivery", "part"]
    lines_df = archive_df.selectExpr(
        "file_name AS delivery",
        f"(line_no - 1) DIV {LINES_PER_PART} AS part",
        "line_no",
        "coalesce(line, '') AS line",
    )
    headers_df = (
        lines_df.select(*partition_cols)
        .distinct()
        .selectExpr("*", "1", literal(header))
    )
    lines_df = lines_df.filter("line_no <> 1").union(headers_df)
    sorted_df = (
        lines_df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
    )
    sorted_df.write.partitionBy(*partition_cols).text(directory)


def read_lines(reader: DataFrameReader | DataStreamReader, directory: str) -> DataFrame:
    """Read the lines of every file under ``directory``, in batch or streaming mode.

    Returns ``path``, ``file_name``, ``line`` and ``position``, a sort key within a delivery made
    up of the part number, the file split's byte offset and the line number within that split.
    """
    text_reader = (
        reader.format("text").schema("value STRING").option("recursiveFileLookup", True)
    )
    lines_df = text_reader.load(directory).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "value AS line",
    )
    numbered_df = lines_df.mapInArrow(
        _add_line_numbers, "path STRING, start BIGINT, line STRING, number BIGINT"
    )
    delivery_expr = _unescape_partition_value(
        _unescape_partition_value(f"regexp_extract(path, {_PART_PATH_PATTERN}, 1)")
    )
    file_name_expr = _unescape_partition_value("substring_index(path, '/', -1)")
    part_expr = (
        f"coalesce(try_cast(regexp_extract(path, {_PART_PATH_PATTERN}, 2) AS INT), 0)"
    )
    return numbered_df.selectExpr(
        "path",
        f"IF(path RLIKE {_PART_PATH_PATTERN}, replace({delivery_expr}, {_DEFAULT_PARTITION}), {file_name_expr}) AS file_name",
        f"struct({part_expr} AS part, start, number) AS position",
        "line",
    )


def _unescape_partition_value(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def _add_line_numbers(batches):
    """Number the lines in each file split, relying on one task reading the whole split in order."""
    last_split, last_line_number = None, 0
    for batch in batches:
        paths, offsets = batch["path"], batch["start"]
        split_keys = np.array([paths.dictionary_encode().indices, offsets])
        is_split_start = np.append(True, np.diff(split_keys).any(axis=0))
        row_indices = np.arange(batch.num_rows)
        split_start_indices = np.maximum.accumulate(row_indices * is_split_start)
        line_numbers = row_indices - split_start_indices + 1
        if (paths[0], offsets[0]) == last_split:
            line_numbers[split_start_indices == 0] += last_line_number
        last_split = (paths[-1], offsets[-1])
        last_line_number = line_numbers[-1]
        yield batch.append_column("number", pa.array(line_numbers))


def parse_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Parse each file's column layout from its header, given the output of ``read_lines``.

    ``width`` is the field count and ``places`` holds the 1-based field position of each expected
    column. ``is_usable`` is false if any column is missing (``lacking``) or duplicated
    (``repeated``). Unknown column names are ignored.
    """
    fields_expr = f"regexp_extract_all(concat(line, ','), {_FIELD_PATTERN})"
    headers_df = lines_df.filter(IS_HEADER).selectExpr(
        "*", f"transform({fields_expr}, f -> {_UNQUOTED}) names"
    )
    expected_names = f"array({format_literals(build_source_header().split(','))})"
    occurrence_count = f"size(names) - size(array_remove(names, {expected_names}[at]))"
    layout_exprs = {
        "width": "size(names)",
        "places": f"transform({expected_names}, name -> int(array_position(names, name)))",
        "lacking": f"filter(array({format_literals(_COLUMNS)}), (name, at) -> {occurrence_count} = 0)",
        "repeated": f"filter(array({format_literals(_COLUMNS)}), (name, at) -> {occurrence_count} > 1)",
    }
    layouts_df = select_columns(headers_df, ("path", "file_name"), layout_exprs)
    return layouts_df.selectExpr("*", "size(lacking) + size(repeated) = 0 AS is_usable")


def validate_files(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Run ``validate_lines`` on the data lines of each usable file, using that file's layout."""
    usable_layouts_df = layouts_df.filter("is_usable").select("path", "width", "places")
    joined_df = lookup_join(
        lines_df.filter(f"NOT ({IS_HEADER})"), usable_layouts_df, ["path"]
    ).filter("width > 0")
    return validate_lines(joined_df, "width", "places").drop(*usable_layouts_df.columns)


def validate_lines(
    lines_df: DataFrame,
    width: str = f"{len(_COLUMNS)}",
    positions: str = f"sequence(1, {len(_COLUMNS)})",
) -> DataFrame:
    """Parse each ``line`` into typed ``id`` and record columns, with a rejection ``reason`` if any.

    The reason is the first that applies: ``blank``; ``layout``, if the field count is wrong or a
    field is improperly quoted; ``id``, if the id is not a 64-bit integer; ``amount``, if an amount
    is neither null nor a finite decimal, in which case ``column_name`` is the first invalid one.
    ``width`` and ``positions`` are SQL expressions for the ``width`` and ``places`` columns of
    ``parse_file_layouts``. They default to the standard layout.
    """
    is_well_formed = f"size(_fields) = {width} AND array_join(_fields, ',') = line"
    ordered_fields = f"transform({positions}, place -> get(_fields, place - 1))"
    is_valid_amount = f"v IS NULL OR v RLIKE {_DECIMAL_PATTERN} AND abs(try_cast(v AS DOUBLE)) < {INFINITY}"
    amounts_expr = f"slice(_values, {2 + len(TEXT_COLUMNS)}, {len(AMOUNT_COLUMNS)})"
    parse_exprs = {
        "_fields": f"regexp_extract_all(concat(line, ','), {_FIELD_PATTERN})",
        "_values": f"""IF({is_well_formed},
            transform(transform({ordered_fields}, f -> {_UNQUOTED}), f -> {nullify_missing_text("f")}), NULL)""",
        "_bad": f"int(array_position(transform({amounts_expr}, v -> {is_valid_amount}), false))",
    }
    parsed_df = lines_df
    for name, expr in parse_exprs.items():
        # Explode a one-element array so that downstream filters do not re-evaluate the expression.
        parsed_df = parsed_df.selectExpr("*", f"explode(array({expr})) AS {name}")
    id_expr = (
        f"IF(_values[0] RLIKE {_INTEGER_PATTERN}, try_cast(_values[0] AS BIGINT), NULL)"
    )
    validation_exprs = {
        "reason": f"""CASE WHEN coalesce(line, '') = '' THEN 'blank'
                           WHEN _values IS NULL THEN 'layout'
                           WHEN {id_expr} IS NULL THEN 'id'
                           WHEN _bad > 0 THEN 'amount' END""",
        "column_name": f"IF({id_expr} IS NOT NULL, get(array({format_literals(AMOUNT_COLUMNS)}), _bad - 1), NULL)",
        "id": id_expr,
    }
    record_exprs = {
        name: (
            f"try_cast(_values[{index}] AS DOUBLE)"
            if name in AMOUNT_COLUMNS
            else f"_values[{index}]"
        )
        for index, name in enumerate(RECORD_COLUMNS, start=1)
    }
    return select_columns(parsed_df, lines_df.columns, validation_exprs | record_exprs)


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed records parsed from valid lines, with their ``file_name``."""
    return select_columns(
        validated_df.filter("reason IS NULL"), ("file_name", "id", *RECORD_COLUMNS)
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their position and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").drop("id", *RECORD_COLUMNS)

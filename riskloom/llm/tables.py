"""Helpers to materialize intermediate tables in shared storage and add result columns to rows."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.functions.sql import aggregate, select_columns, quoted
from riskloom.operators.lookup import with_join_hint
from riskloom.session import resolve_output_dir

MaterializeFn = Callable[[DataFrame], DataFrame]

_SLOTS_PER_PAGE = 4096
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus's Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage, where they survive executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning. It is deleted when
    the application exits.
    """
    file_system, temp_path = _new_temp_path(rows.sparkSession)
    materialized_df = _write_and_reload(rows, temp_path.toString())
    file_system.deleteOnExit(temp_path)
    return materialized_df


@contextmanager
def scratch(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like ``stored`` whose tables are deleted when the block exits."""
    file_system, temp_path = _new_temp_path(spark)
    try:
        yield lambda rows: _write_and_reload(
            rows, f"{temp_path.toString()}/{uuid.uuid4().hex}"
        )
    finally:
        file_system.delete(temp_path, True)


def _new_temp_path(spark: SparkSession):
    """Return the Hadoop file system and a randomly named path in shared storage."""
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(resolve_output_dir(spark))
    return (
        temp_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        temp_path,
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a session config for the jobs that run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet and read it back, freeing shuffle files without waiting for a later GC."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_shared_array(
    entries_df: DataFrame, length: int, agg_expr: str, materialize: MaterializeFn
) -> Column:
    """Build an array of ``length`` values that each task receives once and indexes without a join.

    ``entries_df`` has ``slot`` and ``value`` columns; ``agg_expr`` reduces each slot's values, plus
    a default zero, to one element. Alias the column in its own projection and reference the alias
    only once in the next: Spark then reads the array in place instead of copying it into each row.
    """
    zeros_df = entries_df.sparkSession.range(length).selectExpr(
        "id AS slot", "0L AS value"
    )
    slots_df = aggregate(
        entries_df.unionByName(zeros_df), ["slot"], {"value": agg_expr}
    )
    sorted_values_expr = "sort_array(collect_list(struct(slot, value))).value"
    paged_slots_df = slots_df.selectExpr("*", f"slot DIV {_SLOTS_PER_PAGE} AS page")
    pages_df = aggregate(
        paged_slots_df, ["page"], {"value": sorted_values_expr}
    ).withColumnRenamed("page", "slot")
    return materialize(
        pages_df.selectExpr(f"flatten({sorted_values_expr}) AS elements")
    ).scalar()


def pack_rows(rows: DataFrame, *exprs: str) -> DataFrame:
    """Nest each row in an ``original`` struct to avoid name collisions, and select ``exprs``."""
    return rows.selectExpr("struct(*) AS original", *exprs)


def unpack_rows(rows: DataFrame, computed_cols: Mapping[str, str]) -> DataFrame:
    """Undo ``pack_rows`` and add ``computed_cols``, which replace columns of the same name."""
    names = rows.schema["original"].dataType.names
    columns = {
        (
            name.lower() if name.lower() in computed_cols else name
        ): f"original.{quoted(name)}"
        for name in names
    }
    return select_columns(rows, (), columns | dict(computed_cols))


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected_df``, keeping null ids."""
    rejected_ids_df = with_join_hint(stored(rejected_df.select("doc_id")))
    return select_columns(
        docs.join(rejected_ids_df, "doc_id", "left_anti"), docs.columns
    )

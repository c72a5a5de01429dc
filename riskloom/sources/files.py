"""Hadoop file system operations that Spark's readers and writers do not provide."""

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    file_system, temp_path = _resolve_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _rename(spark, f"{path}.draft", path)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of all files under ``paths`` without opening them."""
    files_df = spark.read.option("recursiveFileLookup", True).load(paths, "binaryFile")
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def write_if_absent(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Atomically create ``folder`` if absent, calling ``write`` on a hidden staging directory."""
    if not glob_paths(spark, folder):
        replace_with_backup(spark, folder, write)


def replace_with_backup(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a hidden staging directory, then rename that directory to ``folder``.

    An existing ``folder`` is backed up in the same parent directory as ``_earlier-NAME-TIME``.
    """
    parent, separator, name = folder.rpartition("/")
    staging_dir = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
    write(staging_dir)
    if glob_paths(spark, folder):
        _rename(spark, folder, f"{parent}{separator}_earlier-{name}-{time.time_ns()}")
    _rename(spark, staging_dir, folder)


def _rename(spark: SparkSession, draft: str, path: str) -> None:
    file_system, source_path = _resolve_path(spark, draft)
    if not file_system.rename(source_path, _resolve_path(spark, path)[1]):
        raise OSError(f"could not create {path}")

"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can write to."""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_array_to_strings(spark: SparkSession, array) -> list[str]:
    # Concatenate in the JVM to avoid one Py4J call per element.
    return (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(array)
        .mkString("\0")
        .split("\0")
        if array
        else []
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return sorted(_java_array_to_strings(spark, paths))


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the URIs of the input files that Spark has listed for ``rows``."""
    return _java_array_to_strings(rows.sparkSession, rows._jdf.inputFiles())


def status(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return a file's fully qualified path, as Spark formats it, and its modification time in milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_status = fs.getFileStatus(hadoop_path)
    return file_status.getPath().toString(), file_status.getModificationTime()


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in ``folder``, including subdirectories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise FileExistsError if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.getUri().getScheme() == "file":
        # On a local filesystem, a rename would overwrite an existing file, whereas a hard link fails.
        try:
            os.link(
                *(
                    fs.makeQualified(p).toUri().getPath()
                    for p in (temp_path, hadoop_path)
                )
            )
        finally:
            fs.delete(temp_path, False)
    elif not fs.rename(temp_path, hadoop_path):
        raise (FileExistsError if fs.exists(hadoop_path) else OSError)(
            f"could not create {path}"
        )

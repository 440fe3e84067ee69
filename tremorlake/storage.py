"""Lightweight metadata operations on any file system accessible through the session's Hadoop configuration."""

import uuid

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to, including scheme and authority."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toUri().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        child.getPath().getName() for child in file_system.listStatus(jvm_path)
    )


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains anything besides the hidden and metadata entries that Spark ignores."""
    return not all(
        name.startswith(("_", ".")) and "=" not in name
        for name in list_child_names(spark, path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    file_system, jvm_path = _without_checksums(spark, path)
    if not file_system.exists(jvm_path):
        return ""
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically by renaming a temporary file, so it is never partially written."""
    file_system, jvm_path = _without_checksums(spark, path)
    _, temp_path = hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not file_system.rename(temp_path, jvm_path):
        # On HDFS and object stores, renaming over an existing file requires the FileContext API.
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context_cls.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(temp_path, jvm_path, options)


def _without_checksums(spark: SparkSession, path: str):
    """Like `hadoop_path`, but bypass checksums: a local file and its checksum sidecar cannot be renamed atomically."""
    file_system, jvm_path = hadoop_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        return file_system.getRawFileSystem(), jvm_path
    return file_system, jvm_path

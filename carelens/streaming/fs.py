"""Small file-system helpers over Hadoop's FileSystem API.

They work for any path Spark can read (local, HDFS, object stores), so
commit markers and batch folders behave the same on a laptop and a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def has_text(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file that holds anything; a writer that was cut off may leave an empty one."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).getLen() > 0


def list_written(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files directly under ``path`` that hold anything."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p)
                  if status.getLen() > 0 and not status.getPath().getName().startswith("."))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that holds ``text`` from the moment it is there.

    The text goes to a hidden file first, which then takes its name. Fails if
    ``path`` already holds something; an empty file there is replaced.
    """
    fs, p = _fs(spark, path)
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}-{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    option = hadoop.Options.Rename.OVERWRITE if fs.exists(p) and not has_text(spark, path) else hadoop.Options.Rename.NONE
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = option
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(hidden), fs.makeQualified(p), options)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()

"""File-system checks that work on any Hadoop-compatible store (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file, folder or glob) matches anything."""
    return bool(matching_paths(spark, path))


def matching_paths(spark: SparkSession, path: str) -> list[str]:
    """Everything that ``path`` (a file, folder or glob) matches."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    matches = fs.globStatus(hpath)
    return [status.getPath().toString() for status in matches or []]


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) if it does not exist yet."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(conf).mkdirs(hpath)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one small file; its folders are created as needed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder and all in it; only for folders the caller made itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def content_stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """``(latest modification time, total bytes)`` of everything under ``path``.

    Changes whenever a file under the path is added, removed or rewritten, so it can key
    reuse of tables derived from the path.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    summary = fs.getContentSummary(hpath)
    latest = fs.getFileStatus(hpath).getModificationTime()
    if fs.getFileStatus(hpath).isDirectory():
        for st in fs.listStatus(hpath):
            latest = max(latest, st.getModificationTime())
    return int(latest), int(summary.getLength())

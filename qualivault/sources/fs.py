"""Small file-system queries through the session's Hadoop file system.

Works for any path Spark can read (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def signature(spark: SparkSession, path: str) -> str:
    """Size and modification time of every file under ``path``, as text."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return f"{path}:missing"
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return f"{path}|" + ",".join(sorted(parts))


def touch(spark: SparkSession, path: str) -> None:
    """Make an empty file, if there is none."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    fs.createNewFile(p)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def delete(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of ``path``, or of every data file in it, by file path."""
    fs, p = _fs(spark, path)
    statuses = [fs.getFileStatus(p)] if fs.getFileStatus(p).isFile() else list(fs.listStatus(p))
    jvm, lines = spark.sparkContext._jvm, {}
    for status in statuses:
        if status.isFile() and status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(status.getPath()), "UTF-8"))
            lines[str(status.getPath())] = reader.readLine()
            reader.close()
    return lines

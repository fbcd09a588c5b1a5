"""Small file-system helpers on the Hadoop FileSystem API (works for any URI Spark reads)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` without its scheme if it lies on a local or mounted file system, else None."""
    fs, p = _fs_and_path(spark, path)
    return p.toUri().getPath().rstrip("/") if fs.getUri().getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist).

    Used only on partition folders, whose number is bounded by the partition
    values (run dates, feeds), never by rows.
    """
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path``; callers only pass folders the library created."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, True))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (an atomic folder rename on HDFS-like stores)."""
    fs, p = _fs_and_path(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))

"""Folders on any storage that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The storage's file system and ``path`` on it."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def written_whole(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` ended: Spark marks it with a last, empty file."""
    storage, path = _located(spark, f"{folder}/_SUCCESS")
    return storage.exists(path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files and folders directly below ``folder`` in order, none if it doesn't
    exist. Names that Spark skips as well (those with a leading ``_`` or ``.``) are left out."""
    storage, path = _located(spark, folder)
    if not storage.exists(path):
        return []
    names = sorted(s.getPath().getName() for s in storage.listStatus(path))
    return [f"{folder}/{name}" for name in names if name[0] not in "_."]


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made in this run, with all it holds."""
    storage, path = _located(spark, folder)
    storage.delete(path, True)

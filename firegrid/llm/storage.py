"""Intermediate tables that several steps read, kept in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from firegrid.session import scratch_path
from firegrid.sources.folders import delete_folder

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and return it reread.

    Later steps then start from the files: a lost executor repeats only the read, and
    Spark knows the table's size when it plans a join.
    """
    path = scratch_path(df.sparkSession, job)
    if (paths := _temporary.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that are ``stored`` within the block when it ends.

    Results that still read them have to be written within the block, by other means.
    """
    paths: list[str] = []
    token = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in paths:
            delete_folder(spark, path)

"""Readers for the source tables, always with explicit schemas, and for point text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firegrid import schemas
from firegrid.sources.records import FILE, RECORD, read_fields


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table (Parquet) with its declared schema."""
    return spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_source(path: str) -> tuple[str, str | None]:
    """Where a streaming file source should look for ``path``: ``(folder, name filter)``.

    Streaming file sources watch folders. A table stored as one local file is watched
    through its folder with a filter on its file name; any other path (a folder, or a
    storage URI, where tables are folders of part files) is watched as it is.
    """
    if "://" not in path and os.path.isfile(path):
        return os.path.dirname(os.path.abspath(path)), os.path.basename(path)
    return path, None


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with an explicit schema, oldest first."""
    folder, name = stream_source(path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class Tables:
    """Lazy accessors for the source tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCE_SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)


def read_points(spark: SparkSession, path: str, x: str | None = None, y: str | None = None,
                sep: str = ",", header: bool = False) -> DataFrame:
    """Points from delimited text: coordinates by column name, or the first two columns.

    Returns ``x`` and ``y`` as doubles and every other field as text, exactly as it stands.
    Fields of files without a header are named ``_c0``, ``_c1`` and so on. Records without two
    finite coordinates give no point.
    """
    names = None if header else spark.read.option("sep", sep).option("multiLine", True).option("escape", '"').csv(path).columns
    raw = read_fields(spark, path, names, sep).drop(RECORD, FILE)
    xs, ys = x or raw.columns[0], y or raw.columns[1]
    rest = [F.col(f"`{c}`") for c in raw.columns if c not in (xs, ys)]
    points = raw.select(F.col(f"`{xs}`").try_cast("double").alias("x"), F.col(f"`{ys}`").try_cast("double").alias("y"), *rest)
    finite = [F.abs(c) < float("inf") for c in ("x", "y")]  # NaN counts as larger than infinity
    return points.where(finite[0] & finite[1])

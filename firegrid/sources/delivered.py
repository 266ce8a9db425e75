"""Source tables from text and JSON files as they are delivered.

Text fields are matched to columns by name and read as text first, so ids keep their leading
zeros. A record with a field that isn't of its column's type is set aside with its file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firegrid import schemas
from firegrid.sources.folders import entries
from firegrid.sources.records import FILE, RECORD, read_fields
from firegrid.sources.tables import table_path


def set_aside(read: DataFrame, wrong: Column, rows: list[Column], record: Column, table: str, rejected: str) -> None:
    """Write ``rows`` to ``table``, and for what is ``wrong`` its ``_file`` and ``record`` to ``rejected``.

    The files that hold wrong records are noted while the table is written, and only these are read again.
    """
    checked, noted = read.withColumn("_wrong", wrong), Observation()
    checked.observe(noted, F.collect_set(F.when(F.col("_wrong"), F.col(FILE))).alias("files")) \
        .where(~F.col("_wrong")).select(*rows).write.parquet(table)
    checked.where(F.col("_wrong") & F.col(FILE).isin(noted.get["files"])).select(FILE, record.alias("record")).write.parquet(rejected)


def typed(fields: DataFrame, schema: T.StructType) -> tuple[DataFrame, Column, list[Column], Column]:
    """Fields, whether a record doesn't fit ``schema``, the typed columns of those that do, and the record as JSON text.

    Columns that the files lack are null.
    """
    fields = fields.select("*", *[F.lit(None).cast("string").alias(n) for n in schema.names if n not in fields.columns])
    cast = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema]
    wrong = reduce(lambda a, b: a | b, [F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
                                        for f in schema], F.col(RECORD).isNotNull())
    return fields, wrong, cast, F.coalesce(RECORD, F.to_json(F.struct(*schema.names)))


def read_stations(spark: SparkSession, path: str) -> tuple[DataFrame, Column, list[Column], Column]:
    """The station catalogue from a JSON array, with what ``typed`` gives for text."""
    schema = T.StructType([*schemas.WEATHER_STATIONS, T.StructField(RECORD, T.StringType())])
    read = spark.read.schema(schema).option("multiLine", True).option("columnNameOfCorruptRecord", RECORD).json(path) \
        .select("*", F.col("_metadata.file_path").alias(FILE))
    # Spark doesn't read the record column alone; the id is null wherever a record is set.
    return read, F.col(RECORD).isNotNull(), [F.col(n) for n in schemas.WEATHER_STATIONS.names], F.concat_ws("", RECORD, "id")


def load_delivered(spark: SparkSession, folder: str, tables_dir: str) -> dict[str, DataFrame]:
    """Write the delivered files below ``folder`` as typed Parquet tables to ``tables_dir``.

    Expects ``fire_detections`` (headed text), ``daily_observations`` (a headed text file or
    folder for each year, with columns in any order), ``cell_neighbours`` (text without
    header) and ``weather_stations`` (a JSON array). Rejected records go to
    ``tables_dir/rejected``. Returns the written tables.
    """
    years = [read_fields(spark, path) for path in entries(spark, f"{folder}/daily_observations")]
    loaded = {
        "fire_detections": typed(read_fields(spark, f"{folder}/fire_detections"), schemas.FIRE_DETECTIONS),
        "daily_observations": typed(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), years),
                                    schemas.DAILY_OBSERVATIONS),
        "cell_neighbours": typed(read_fields(spark, f"{folder}/cell_neighbours", schemas.CELL_NEIGHBOURS.names),
                                 schemas.CELL_NEIGHBOURS),
        "weather_stations": read_stations(spark, f"{folder}/weather_stations"),
    }
    for name, found in loaded.items():
        set_aside(*found, table_path(tables_dir, name), f"{tables_dir}/rejected/{name}")
    return {name: spark.read.parquet(table_path(tables_dir, name)) for name in loaded}


def leaves(schema: T.StructType, above: str = "") -> Iterator[tuple[str, T.DataType]]:
    """Path and type of every column, with the fields of structs in place of the struct."""
    for field in schema:
        if isinstance(field.dataType, T.StructType):
            yield from leaves(field.dataType, f"{above}{field.name}.")
        else:
            yield f"{above}{field.name}", field.dataType


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and distinct values of each column of the table called ``name``."""
    columns, counts = list(leaves(table.schema)), [F.count(F.lit(1)).alias("n")]
    for i, (path, kind) in enumerate(columns):
        # Maps can't be compared, but their sorted entries can.
        value = F.array_sort(F.map_entries(path)) if isinstance(kind, T.MapType) else F.col(path)
        counts += [F.count(path).alias(f"filled_{i}"), F.countDistinct(value).alias(f"distinct_{i}")]
    rows = F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.lit(path).alias("column_name"), F.col("n").alias("n_rows"),
        (F.col("n") - F.col(f"filled_{i}")).alias("n_nulls"), F.col(f"distinct_{i}").alias("n_distinct"))
        for i, (path, _) in enumerate(columns)])
    return table.agg(*counts).select(F.inline(rows))

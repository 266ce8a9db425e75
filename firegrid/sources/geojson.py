"""GeoJSON point features as rows.

``read_geojson`` reads FeatureCollection documents (one per file, read whole by one
task each, as the format requires) or newline-delimited features (GeoJSON text
sequences, split across tasks like any text file; the format to prefer for large
inputs). Each feature becomes one row: its point coordinates as ``x`` and ``y`` and its
properties as typed columns, with the types given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _feature_type(properties: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        ])),
        T.StructField("properties", properties),
    ])


def read_geojson(spark: SparkSession, path: str, properties: T.StructType,
                 feature_per_line: bool = False) -> DataFrame:
    """Point features below ``path`` -> ``x``, ``y``, ``geometry_type`` and the
    properties' columns. Features whose geometry is not a point keep null coordinates."""
    feature = _feature_type(properties)
    if feature_per_line:
        features = spark.read.schema(feature).json(path)
    else:
        collection = T.StructType([T.StructField("type", T.StringType()),
                                   T.StructField("features", T.ArrayType(feature))])
        features = (spark.read.schema(collection).option("multiLine", "true").json(path)
                    .select(F.explode("features").alias("f")).select("f.*"))
    point = F.col("geometry.type") == "Point"
    return features.select(
        F.when(point, F.col("geometry.coordinates")[0]).alias("x"),
        F.when(point, F.col("geometry.coordinates")[1]).alias("y"),
        F.col("geometry.type").alias("geometry_type"),
        *[F.col(f"properties.{f.name}").alias(f.name) for f in properties.fields])

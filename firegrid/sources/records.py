"""Records of delimited text, read by many tasks for each file.

Most files hold one record per line, and Spark's reader splits those. A quoted field may contain
line breaks, though, and then a task that starts in the middle of a file can't tell whether it
starts within quotes. The number of quotes before that place tells: it is odd within quotes. So
quotes are counted for each block of a file, and the sums of the earlier blocks are passed on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD, FILE = "_record", "_file"
#: Stands for quoted empty text while reading, which Spark would turn into null.
EMPTY = "\ue000"
#: Stands for a quoted part while quotes are checked.
QUOTED = "\ue001"


def well_quoted(line: Column, sep: str) -> Column:
    """Whether all quotes of a line enclose whole fields, or are doubled within such a field."""
    bare = F.regexp_replace(F.regexp_replace(line, "\r\\z", ""), '"[^"]*"', QUOTED)
    other = f"[^{re.escape(sep)}{QUOTED}]"
    return ~bare.rlike(f'"|{other}{QUOTED}|{QUOTED}{other}')


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, the ``block`` of the file that a task read it in, and its order there."""
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"))


def placed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their number ``n`` in the block, and whether they start and end ``within`` quotes."""
    lines = lines.withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    earlier = Window.partitionBy(FILE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(FILE, "block").agg(F.sum("quotes").alias("quotes")) \
        .select(FILE, "block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy(FILE, "block").orderBy("at")
    passed = F.col("before") + F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return lines.join(blocks, [FILE, "block"]).select(
        FILE, "block", "value", F.row_number().over(order).alias("n"),
        ((passed - F.col("quotes")) % 2 == 1).alias("starts_within"), (passed % 2 == 1).alias("ends_within"))


def joined_records(placed: DataFrame) -> DataFrame:
    """Put the lines of each record together: ``_file``, its number ``record`` from 1, and its ``text``."""
    begins = F.when(F.col("starts_within"), 0).otherwise(1)
    earlier = Window.partitionBy(FILE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(FILE, "block").agg(F.sum(begins).alias("records")) \
        .select(FILE, "block", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy(FILE, "block").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    numbered = placed.join(blocks, [FILE, "block"]).withColumn("record", F.col("before") + F.sum(begins).over(order))
    lines = F.sort_array(F.collect_list(F.struct("block", "n", "value")))
    return numbered.groupBy(FILE, "record").agg(F.array_join(lines["value"], "\n").alias("text")) \
        .select(FILE, "record", F.regexp_replace("text", "\r\\z", "").alias("text"))


def read_fields(spark: SparkSession, path: str, names: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Every field as text, by the file's header or, for files without one, by ``names``.

    ``_record`` holds a record whose number of fields is wrong, ``_file`` the file's path.

    A pass over the lines finds the files that need more than Spark's split reader: those with
    line breaks in quoted fields are cut by counting quotes. Where quotes stand within unquoted
    fields or are never closed, counting them would mislead, and one task reads the file.
    """
    options = {"sep": sep, "escape": '"', "emptyValue": EMPTY, "columnNameOfCorruptRecord": RECORD}
    reader = spark.read.options(**options).option("header", names is None)
    header = names is None
    names = names or reader.option("multiLine", True).csv(path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, RECORD]])

    def read(several_lines: bool) -> DataFrame:
        return reader.schema(schema).option("multiLine", several_lines).csv(path).select("*", F.col("_metadata.file_path").alias(FILE))

    def files(lines: DataFrame, right: Column) -> list[str]:
        """Files with a line for which ``right`` doesn't hold."""
        return [r[FILE] for r in lines.where(~right).select(FILE).distinct().collect()]

    lines = read_lines(spark, path)
    split = files(lines, well_quoted(F.col("value"), sep) & ~F.col("value").rlike("\r(?!\\z)"))
    found = read(False)
    if split:
        placed = placed_lines(lines.where(F.col(FILE).isin(split)))
        # With the quotes that other lines hold, each line has to be right on its own.
        closed = F.concat(F.when(F.col("starts_within"), '"').otherwise(""), F.regexp_replace("value", "\r\\z", ""),
                          F.when(F.col("ends_within"), '"').otherwise(""))
        whole = files(placed, well_quoted(closed, sep))
        records = joined_records(placed.where(~F.col(FILE).isin(whole))).where("text != ''")
        if header:
            records = records.where("record > 1")
        ddl = ", ".join(f"`{n.replace('`', '``')}` string" for n in schema.names)
        fields = F.from_csv("text", ddl, {**options, "multiLine": "true"})
        found = found.where(~F.col(FILE).isin(split)).union(records.select(fields.alias("fields"), FILE).select("fields.*", FILE))
        if whole:
            found = found.union(read(True).where(F.col(FILE).isin(whole)))
    return found.select(*[F.when(F.col(f"`{n}`") == EMPTY, "").otherwise(F.col(f"`{n}`")).alias(n) for n in names], RECORD, FILE)

"""Streaming merge of daily weather rows into the station-day history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firegrid import schemas
from firegrid.sources.tables import read_stream
from firegrid.streaming import upsert
from firegrid.streaming.detections import _run

HISTORY_KEYS = ["station_id", "date"]


def read_observation_stream(spark: SparkSession, path: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Observation files under ``path`` as a stream, oldest file first."""
    return read_stream(spark, path, schemas.DAILY_OBSERVATIONS, max_files_per_trigger)


def observations_upsert_stream(spark: SparkSession, source: str, table: str,
                               checkpoint: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Merge arriving rows into the history at ``table`` keyed by (station_id, date):
    a new key is inserted and an existing key takes the arriving row. Rows of one batch
    that share a key are copies, so the batch keeps one of them."""
    upsert.create_log(spark, table, schemas.DAILY_OBSERVATIONS)
    stream = read_observation_stream(spark, source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(batch.dropDuplicates(HISTORY_KEYS), table, batch_id)

    _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now=True)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    return upsert.read_latest(spark, table, HISTORY_KEYS).select(
        *schemas.DAILY_OBSERVATIONS.names)

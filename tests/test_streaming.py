"""Streaming jobs: after the whole table has arrived, in several files and across a
stop and restart, each result equals its batch counterpart row for row.

The detection files are cut from the table newest day first, so every later file holds
older acquisition dates: each batch after the first is made of late rows.
"""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from firegrid.plans import queries as q
from firegrid.streaming import weather as sw

N_FILES = 4


def _rows(df):
    def norm(v):
        if isinstance(v, float) and v != v:
            return "nan"
        if isinstance(v, list):
            return tuple(v)
        return v
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def _split(source: str, folder: str, order: str, ascending: bool) -> list[str]:
    """Write the table as N_FILES Parquet files in the given order, oldest mtime first."""
    os.makedirs(folder)
    table = pq.read_table(source)
    ordered = table.sort_by([(order, "ascending" if ascending else "descending")])
    size = -(-ordered.num_rows // N_FILES)
    paths = []
    for i in range(N_FILES):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(ordered.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
        paths.append(path)
    return paths


def _stage(paths: list[str], inbox: str, upto: int) -> None:
    os.makedirs(inbox, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(inbox, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copy2(p, target)


@pytest.fixture(scope="module")
def detection_files(odd, tmp_path_factory):
    base = tmp_path_factory.mktemp("detections")
    return _split(os.path.join(odd, "fire_detections.parquet"), str(base / "all"),
                  "acq_date", ascending=False), base


def _in_two_runs(run, paths, base, name):
    """Feed half the files, stop, then feed the rest and restart from the checkpoint."""
    inbox = str(base / f"{name}-inbox")
    _stage(paths, inbox, N_FILES // 2)
    run(inbox)
    _stage(paths, inbox, N_FILES)
    run(inbox)


def test_observation_upsert_stream(spark, odd, tmp_path):
    paths = _split(os.path.join(odd, "daily_observations.parquet"), str(tmp_path / "all"),
                   "date", ascending=True)
    hist, ckpt = str(tmp_path / "history"), str(tmp_path / "ckpt")

    def run(inbox):
        sw.observations_upsert_stream(spark, inbox, hist, ckpt, max_files_per_trigger=1)

    _in_two_runs(run, paths, tmp_path, "obs")
    got = sw.read_history(spark, hist)
    want = q.combined_weather_history(spark, odd).select(*got.columns)
    assert _rows(got) == _rows(want)
    assert got.count() == got.select("station_id", "date").distinct().count()

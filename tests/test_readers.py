"""Readers and text cleaning on small hand-made inputs (all values made up for the
tests)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T
from firegrid.sources import geojson


@pytest.mark.parametrize("per_line", [False, True])
def test_geojson_points_and_other_geometries(spark, tmp_path, per_line):
    feats = [
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [-120.5, 38.0]},
         "properties": {"frp": 1.5, "acq_date": "2020-08-01"}},
        {"type": "Feature", "geometry": {"type": "LineString",
                                         "coordinates": [[0, 0], [1, 1]]},
         "properties": {"frp": None, "acq_date": "2020-08-02"}},
    ]
    path = tmp_path / "f.json"
    if per_line:
        path.write_text("\n".join(json.dumps(f) for f in feats))
    else:
        path.write_text(json.dumps({"type": "FeatureCollection", "features": feats}))
    props = T.StructType([T.StructField("frp", T.DoubleType()),
                          T.StructField("acq_date", T.DateType())])
    got = [tuple(r) for r in geojson.read_geojson(spark, str(path), props, per_line)
           .orderBy("acq_date").collect()]
    assert [g[:3] + (g[3],) for g in got] == [(-120.5, 38.0, "Point", 1.5),
                                               (None, None, "LineString", None)]
    assert str(got[0][4]) == "2020-08-01"

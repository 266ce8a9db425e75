"""Text and JSON deliveries. All records are made up for the tests, the broken ones too."""

from __future__ import annotations

import csv
import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from firegrid.sources import delivered, records
from firegrid.sources.tables import read_points


def test_delivery_loads_by_name_and_sets_broken_records_aside(spark, tmp_path):
    src = tmp_path / "in"
    (src / "daily_observations").mkdir(parents=True)
    (src / "daily_observations" / "2012.csv").write_text("station_id,date,tavg\n01000,2012-01-01,1.5\n01000,soon,2\n")
    (src / "daily_observations" / "2013.csv").write_text('tavg,date,station_id\n,2013-01-01,"a ""b"",\nc"\n3,2013-01-02,""\n')
    (src / "fire_detections").write_text("latitude,longitude,acq_time\n1,2,0042\n")
    (src / "cell_neighbours").write_text("1,2,3,,,,,,\n4,x,,,,,,,\n5,6\n")
    (src / "weather_stations").write_text(json.dumps([{"id": "01000", "name": {"en": "A"}, "inventory": {"daily": {"end": "2020-01-01"}}}]))
    tables = delivered.load_delivered(spark, str(src), str(tmp_path / "out"))

    days = {(r.station_id, r.date, r.tavg) for r in tables["daily_observations"].collect()}
    assert days == {("01000", dt.date(2012, 1, 1), 1.5), ('a "b",\nc', dt.date(2013, 1, 1), None), ("", dt.date(2013, 1, 2), 3.0)}
    assert [r.acq_time for r in tables["fire_detections"].collect()] == ["0042"]
    assert [tuple(r)[:3] for r in tables["cell_neighbours"].collect()] == [(1, 2, 3)]
    assert tables["weather_stations"].first().inventory.daily.end == dt.date(2020, 1, 1)
    rejected = {n: spark.read.parquet(str(tmp_path / "out" / "rejected" / n)).collect() for n in tables}
    assert {n: len(r) for n, r in rejected.items()} == {
        "fire_detections": 0, "daily_observations": 1, "cell_neighbours": 2, "weather_stations": 0}
    assert rejected["daily_observations"][0]["_file"].endswith("2012.csv")


def test_only_files_with_rejected_records_are_read_again(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "right").write_text("1\n2\n3\n")
    (tmp_path / "in" / "broken").write_text("4\nx\n")
    judged = spark.sparkContext.accumulator(0)

    def wrong(value):
        judged.add(1)
        return value == "x"

    read, out = records.read_fields(spark, str(tmp_path / "in"), ["value"]), [str(tmp_path / n) for n in ("table", "rejected")]
    delivered.set_aside(read, F.udf(wrong, "boolean")("value"), [F.col("value")], F.col("value"), *out)
    assert {r.value for r in spark.read.parquet(out[0]).collect()} == {"1", "2", "3", "4"}
    assert [(r["_file"].split("/")[-1], r.record) for r in spark.read.parquet(out[1]).collect()] == [("broken", "x")]
    assert judged.value == 5 + 2


def test_deliveries_without_rows_and_with_a_broken_catalogue(spark, tmp_path):
    src = tmp_path / "in"
    (src / "daily_observations").mkdir(parents=True)
    (src / "daily_observations" / "2012.csv").write_text("station_id,date\n")
    (src / "fire_detections").write_text("latitude,longitude\n")
    (src / "cell_neighbours").write_text("")
    (src / "weather_stations").write_text('[{"id": "01000"')
    tables = delivered.load_delivered(spark, str(src), str(tmp_path / "out"))
    assert {n: t.count() for n, t in tables.items()} == dict.fromkeys(tables, 0)
    rejected = {n: [r.record for r in spark.read.parquet(str(tmp_path / "out" / "rejected" / n)).collect()] for n in tables}
    assert rejected == {n: ['[{"id": "01000"'] if n == "weather_stations" else [] for n in tables}


def test_two_points_without_header_are_two_rows(spark, tmp_path):
    (tmp_path / "points.csv").write_text("-117.3,33.6\n-117.2,33.7\n")
    assert {tuple(r) for r in read_points(spark, str(tmp_path / "points.csv")).collect()} == {(-117.3, 33.6), (-117.2, 33.7)}


def test_one_file_with_quoted_line_breaks_is_read_by_several_tasks(spark, tmp_path):
    texts = ["plain", 'two\nlines, "quoted"', "", "\n\n", 'ends with "', "a\r\nb", "é\n" * 40, "x" * 300]
    rows = [(str(i), texts[i * 7 % 8] if i % 3 else "plain", str(i % 5)) for i in range(3000)]
    with open(tmp_path / "broken lines.csv", "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, quoting=csv.QUOTE_ALL)
        writer.writerows([("id", "text", "n"), *rows])
    # Made-up stray quotes, between which no line break may be taken for part of a field.
    (tmp_path / "stray.csv").write_text('id,text,n\n-1,a 5" pipe,0\n-2,b,0\n-3,a 6" pipe,0\n')
    (tmp_path / "lines.csv").write_text('id,text,n\r\n-4,"a ""b""",0\r\n-5,c\r\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        blocks = records.read_lines(spark, str(tmp_path / "broken lines.csv")).select("block").distinct().count()
        found = records.read_fields(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert blocks > 5
    assert Counter((r["id"], r["text"], r["n"]) for r in found) == Counter(
        [*rows, ("-1", 'a 5" pipe', "0"), ("-2", "b", "0"), ("-3", 'a 6" pipe', "0"), ("-4", 'a "b"', "0"), ("-5", "c", None)])
    assert [r["_record"] for r in found if r["_record"]] == ["-5,c"]

"""API files, CSV exports, loads and the incremental merge."""

import json
import os

import pytest
from pyspark.sql import functions as F

from paceline.operators import checks, ingest, staging, warehouse
from paceline.schemas import API_BATCH_SCHEMA, RAW_COLUMNS
from paceline.sources import api
from tests.rows import golden_raw, raw_frame, raw_row


def batches(spark, files):
    """files: list of (file_name, athlete_id, fetched_at text, body)."""
    return spark.createDataFrame(files, "file_name string, athlete_id long, fetched_at string, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp")).select(*API_BATCH_SCHEMA.fieldNames())


def obj(i, start="2025-03-05T07:00:00Z", **kw):
    o = {"id": i, "name": f"act {i}", "type": "Run", "start_date_local": start, "distance": 5000,
         "moving_time": 1500, "elapsed_time": 1600}
    o.update(kw)
    return o


def test_file_validation(spark):
    df = batches(spark, [
        ("f1", 1, "2025-01-01 00:00:00", json.dumps([obj(1), obj(2)], indent=2)),
        ("f1", 1, "2025-01-01 00:00:00", json.dumps([obj(1), obj(2)], indent=2)),
        ("f2", 1, "2025-01-02 00:00:00", " [] \n"),
        ("f3", 1, "2025-01-03 00:00:00", '[{"id": 1, "na'),
        ("f4", 1, "2025-01-04 00:00:00", '{"message": "Rate Limit Exceeded"}'),
        ("f5", 1, "2025-01-05 00:00:00", '[{"id": 1}] trailing text'),
    ])
    got = {r.file_name: (r.status, r.element_count) for r in api.api_file_validation(df).collect()}
    assert got == {"f1": ("ok", 2), "f2": ("empty", 0), "f3": ("malformed", None), "f4": ("malformed", None),
                   "f5": ("malformed", None)}


def test_activity_rows_types_and_positions(spark):
    body = json.dumps([obj(10, distance=12, suffer_score=12.0, extra_key={"x": 1}),
                       {"id": 11.0, "distance": None}, obj(10)])
    rows = api.api_activity_rows(batches(spark, [("f", 7, "2025-01-01 00:00:00", body)])) \
        .orderBy("position").collect()
    assert [r.position for r in rows] == [0, 1, 2]
    assert rows[0].id == 10 and rows[0].distance == 12.0 and rows[0].suffer_score == 12.0
    assert rows[1].id == 11 and rows[1].name is None and rows[1].distance is None
    assert rows[0].athlete_id == 7


def test_landing_round_trip(spark, work):
    body = json.dumps([obj(1), {}, obj(2, start="2025-03-06T08:00:00")])
    df = batches(spark, [("f", 7, "2025-01-01 00:00:00", body), ("g", 7, "2025-01-02 00:00:00", "oops")])
    api.land_api_batches(df, f"{work}/landing")
    back = api.read_landed(spark, f"{work}/landing")
    direct = api.api_activity_rows(df).drop("athlete_id")
    got = sorted(back.select(*direct.columns).collect(), key=lambda r: (r.file_name, r.position))
    assert got == sorted(direct.collect(), key=lambda r: (r.file_name, r.position))
    assert back.count() == 3


def test_raw_mapping(spark):
    body = json.dumps([obj(1, distance=2675, flagged=True, manual=True),
                       obj(2, distance=0), obj(3, start="2024-01-05T17:03:09+02:00")])
    m = {r.activity_id: r for r in ingest.api_raw_mapping(
        api.api_activity_rows(batches(spark, [("f", 7, "2025-01-01 00:00:00", body)]))).collect()}
    assert m[1].distance_km == 2.67 and m[1].flagged == 1.0 and m[1].from_upload == 1.0
    assert m[2].distance_km == 0.0 and m[2].average_speed is None and m[2].flagged == 0.0
    assert m[3].activity_date == "Jan 5, 2024, 5:03:09 PM"
    assert m[1].activity_date == "Mar 5, 2025, 7:00:00 AM" and m[1].filename == "api_feed"


def test_high_water_marks(spark):
    stg = staging.stage_activities(golden_raw(spark))
    r = ingest.high_water_marks(stg).first()
    assert r.latest_start_local.isoformat() == "2025-03-03T07:00:00" and r.latest_epoch == 1740985200
    with pytest.raises(ValueError):
        ingest.require_any_date(stg.limit(0))


def test_activities_after_mark(spark):
    stg = staging.stage_activities(golden_raw(spark))
    body = json.dumps([obj(1, start="2025-03-03T07:00:00Z"), obj(2, start="2025-03-03T07:00:01Z"),
                       obj(3, start=None)])
    df = batches(spark, [("f", 1, "2025-03-05 00:00:00", body), ("g", 2, "2025-03-05 00:00:00", json.dumps([obj(4)]))])
    kept = ingest.activities_after_mark(api.api_activity_rows(df), ingest.high_water_marks(stg))
    assert sorted(r.id for r in kept.collect()) == [2, 4]


# Made-up export file for the test: repeated Distance header, a BOM, CRLF and a
# quoted description holding a comma, doubled quotes and a line break.
EXPORT_TEXT = ("﻿Activity ID,Activity Date,Activity Name,Activity Type,Activity Description,"
               "Distance,Distance,Moving Time,Commute,Private Note\r\n"
               '42,"Jan 5, 2024, 7:03:09 AM", Morning Run ,Run,"hills, ""hard""\r\nday",5.01,5012.3,1500,true,x\r\n'
               '43,"Jan 6, 2024, 7:03:09 AM",,Weight Training,,0,0,1800,false,\r\n')


def test_merge_fact_lookback(spark):
    target = warehouse.activity_fact(staging.stage_activities(golden_raw(spark)))
    new = raw_frame(spark, [
        raw_row(10, "Feb 28, 2025, 7:00:00 AM", "Run", 5.0, 1500.0),
        raw_row(11, "Mar 1, 2025, 7:00:00 AM", "Run", 5.0, 1500.0),
        raw_row(12, "Mar 4, 2025, 7:00:00 AM", "Run", 5.0, 1500.0),
        raw_row(1, "Dec 23, 2024, 7:00:00 AM", "Run", 6.0, 1500.0),
        raw_row(7, "Mar 3, 2025, 7:00:00 AM", "Run", 13.0, 3600.0),
    ])
    source = warehouse.activity_fact(staging.stage_activities(golden_raw(spark).unionByName(new)))
    merged, quarantined = warehouse.merge_fact(target, source)
    rows = merged.collect()
    ids = sorted(r.activity_id for r in rows)
    assert ids == [1, 2, 3, 4, 5, 6, 7, 11, 12]
    assert {r.activity_id: r.distance_km for r in rows}[1] == 5.0
    # id 7 has two versions in the delta (old and edited): quarantined, target kept.
    assert {r.activity_id: r.distance_km for r in rows}[7] == 12.0
    assert sorted(r.activity_id for r in quarantined.collect()) == [7, 7]
    again, _ = warehouse.merge_fact(merged, source)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_merge_accepts_single_edit(spark):
    target = warehouse.activity_fact(staging.stage_activities(golden_raw(spark)))
    edit = warehouse.activity_fact(staging.stage_activities(raw_frame(spark, [
        raw_row(7, "Mar 3, 2025, 7:00:00 AM", "Run", 13.0, 3600.0)])))
    merged, _ = warehouse.merge_fact(target, edit)
    assert {r.activity_id: r.distance_km for r in merged.collect()}[7] == 13.0
    full, _ = warehouse.merge_fact(None, target)
    assert full.count() == 7


def test_checks_on_planted_faults(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "activity_id long")
    u = checks.check_unique(df, "activity_id").collect()
    assert [(r.activity_id, r["count"]) for r in u] == [(1, 2)]
    assert checks.check_not_null(df, "activity_id").count() == 2


def test_data_tests_pass_on_golden(spark):
    stg = staging.stage_activities(golden_raw(spark))
    from paceline.operators import reports
    f = warehouse.activity_fact(stg)
    out = checks.data_tests({"stage_activities": stg, "date_dimension": warehouse.date_dimension(stg),
                             "activity_fact": f, "run_progression": reports.run_progression(f),
                             "weekly_training": reports.weekly_training(f)}).collect()
    assert len(out) == 22 and all(r.failures == 0 for r in out)


def test_duplicates_and_nulls(spark):
    rows = [raw_row(1, "Jan 5, 2024, 7:03:09 AM", "Run", 5.0, 1500.0),
            raw_row(1, "Jan 5, 2024, 7:03:09 AM", "Run", 5.0, 1500.0),
            raw_row(1, "Jan 5, 2024, 7:03:09 AM", "Run", 6.0, 1500.0),
            raw_row(2, None, None)]
    raw = raw_frame(spark, rows)
    d = checks.duplicate_activity_ids(raw).first()
    assert (d.activity_id, d.occurrences, d.versions, d.athlete_ids) == (1, 3, 2, 1)
    nulls = checks.null_required_fields(staging.stage_activities(raw)).collect()
    assert sorted(r.column_name for r in nulls) == ["activity_date", "activity_datetime", "activity_type"]
    prof = {r.column_name: r for r in checks.column_null_profile(raw).collect()}
    assert len(prof) == len(RAW_COLUMNS)
    assert (prof["distance_km"].null_count, prof["distance_km"].distinct_count) == (1, 2)


def test_type_spellings(spark):
    raw = raw_frame(spark, [raw_row(1, None, "Weight Training"), raw_row(2, None, "WeightTraining"),
                            raw_row(3, None, "weight-training"), raw_row(4, None, "Run")])
    got = {r.activity_type: (r.normalized_type, r.variants) for r in checks.activity_type_spellings(raw).collect()}
    assert got["WeightTraining"] == ("weighttraining", 3) and got["Run"] == ("run", 1)


def test_real_tables_load(spark, data_dir):
    from paceline.sources.tables import read_api_batches, table_path
    df = read_api_batches(spark, table_path(data_dir, "api_batches"))
    v = api.api_file_validation(df)
    n = api.api_activity_rows(df).count()
    assert v.where("status != 'malformed'").agg(F.sum("element_count")).first()[0] == n
    assert os.path.basename(data_dir) == "sf0.001"

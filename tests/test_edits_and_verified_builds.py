"""Edits of loaded activities and checked builds, on small tables built here."""

import json
from collections import Counter

import pytest

from paceline.operators import checks, differences, staging
from paceline.plans import edit_sync
from paceline.schemas import RAW_COLUMNS
from tests.rows import raw_frame, raw_row
from tests.test_ingest import batches, obj

JAN, FEB = "Jan 10, 2024, 7:00:00 AM", "Feb 20, 2024, 7:00:00 AM"


def test_newest_copies_edit_every_stored_row(spark, work):
    raw = [raw_row(1, JAN, "Weight Training", 5.0, 1500.0, filename="a.fit", activity_description="kept"), raw_row(2, FEB, "Run", 8.0, 2500.0),
           raw_row(2, FEB, "Run", 8.0, 2500.0), raw_row(3, FEB, "Run", 1.0, 600.0), raw_row(4, None, None), raw_row(5, JAN, "Run", 5.0, 1500.0)]
    same = obj(5, start="2024-01-10T07:00:00Z", name="Activity 5", elapsed_time=1560)
    files = [("a.json", 1, "2024-03-01 00:00:00", json.dumps([{"id": 2, "name": "older"}, {"id": 9, "name": "unknown"}])),
             ("b.json", 7, "2024-03-02 00:00:00", json.dumps([
                 {"id": 1, "type": "WeightTraining", "distance": 6000, "calories": None, "name": "new"},
                 {"id": 2, "start_date_local": "2024-01-02T08:00:00Z", "flagged": True}, {"id": 2, "name": "second in its file"},
                 {"id": 4, "type": "Walk", "distance": 1000, "moving_time": 500}, same])),
             ("c.json", 1, "2024-03-03 00:00:00", "[{")]
    tables = edit_sync.EditableTables(spark, f"{work}/tables")
    tables.start(raw_frame(spark, raw))
    # The speed that the same copy of 5 gives is not stored yet, so that row changes too.
    changed = tables.sync(batches(spark, files), f"{work}/one")
    assert changed.columns == RAW_COLUMNS
    rows = {r.activity_id: r for r in changed.collect()}
    assert Counter(r.activity_id for r in changed.collect()) == {1: 1, 2: 2, 4: 1, 5: 1}
    one = rows[1]
    assert (one.activity_name, one.activity_type, one.distance_km, one.distance_m) == ("new", "Weight Training", 6.0, 6000.0)
    assert (one.average_speed, one.moving_time, one.filename, one.activity_description, one.athlete_id) == (None, 1500.0, "a.fit", "kept", 1)
    assert (rows[2].activity_date, rows[2].activity_name, rows[2].flagged) == ("Jan 2, 2024, 8:00:00 AM", "Activity 2", 1.0)
    assert (rows[4].activity_type, rows[4].average_speed, rows[5].average_speed) == ("Walk", 2.0, 5000 / 1500)

    assert tables.raw.read().count() == len(raw)
    assert differences.row_differences(tables.fact.read(), tables.full_fact()).count() == 0
    assert sorted(r.activity_id for r in tables.fact.read().where("activity_date < '2024-02-01'").collect()) == [1, 2, 2, 5]
    assert tables.sync(batches(spark, files), f"{work}/two").count() == 0


def test_unfinished_sync_is_completed(spark, work):
    tables = edit_sync.EditableTables(spark, f"{work}/tables")
    tables.start(raw_frame(spark, [raw_row(1, JAN, "Run", 5.0)]))
    tables.raw.replace(raw_frame(spark, [raw_row(1, FEB, "Run", 6.0)]))  # as a run leaves it that stops before the fact
    assert tables.sync(batches(spark, []), f"{work}/next").count() == 0
    assert [r.distance_km for r in tables.fact.read().collect()] == [6.0]


FAULTY = [raw_row(1, JAN, "Run", 5.0, 1500.0), raw_row(1, JAN, "Run", 5.0, 1500.0), raw_row(1, JAN, "Run", 5.0, 1500.0),
          raw_row(2, None, None), raw_row(3, "yesterday", "Run"), raw_row(3, "yesterday", "Run"), raw_row(4, JAN, None),
          raw_row(5, JAN, "Run", 5.0), raw_row(5, FEB, "Run", 5.0), raw_row(6, "Feb  20, 2024, 7:00:00 AM", "Run", 8.0, 2500.0), raw_row(6, None, "Run")]


def test_one_pass_counts_what_separate_checks_count(spark):
    rows = spark.createDataFrame([(1, 5, 5, None), (1, 5, 6, "x"), (1, 5, None, None), (2, 5, 6, "x"), (2, None, 6, None), (2, None, 7, "x")],
                                 "athlete_id long, a long, b long, c string")
    got = {(r.column_name, r.test): r.failures for r in checks.declared_checks("m", rows, ["a", "b"], ["a", "b", "c"], ["athlete_id"]).collect()}
    assert got == {("a", "unique"): 1, ("b", "unique"): 1, ("a", "not_null"): 2, ("b", "not_null"): 1, ("c", "not_null"): 3}
    none = checks.declared_checks("m", rows.limit(0), ["a"], ["a"]).collect()
    assert [r.failures for r in none] == [0, 0]

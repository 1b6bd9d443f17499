"""Worked answers for habits, gear forecasts and unusable files, over activities made up for the tests."""

from datetime import date, datetime

from paceline.operators import ingest, staging, warehouse
from paceline.sources import api
from tests.rows import raw_frame, raw_row
from tests.test_ingest import batches


def fact(spark, rows):
    return warehouse.activity_fact(staging.stage_activities(raw_frame(spark, [raw_row(*r[:4], **r[4]) for r in rows])))


def day(text):
    return f"{text}, 7:00:00 AM"


def test_unusable_files_between_usable_ones_form_a_window(spark):
    bodies = ["oops", "[]", "{", "x", "[]", "y"]
    files = [(f"f{i}", 1, f"2024-01-0{1 + i // 2} 0{i}:00:00", body) for i, body in enumerate(bodies)]
    got = sorted(ingest.refetch_windows(api.api_file_validation(batches(spark, files + files[:1]))).collect(), key=lambda r: r.last_file_name)
    assert [(r.last_file_name, r.fetch_after, r.malformed_files) for r in got] == [
        ("f0", None, 1), ("f3", datetime(2024, 1, 1, 1), 2), ("f5", datetime(2024, 1, 3, 4), 1)]

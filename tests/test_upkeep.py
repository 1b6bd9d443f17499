"""The lasting warehouse on small tables built here: scheduled runs, repairs, folder loads, reports kept by month."""

import json
import os
from datetime import date

from pyspark.sql import functions as F

from paceline.operators import differences, reports, warehouse
from paceline.sources.monthly_table import MonthlyTable
from tests.rows import raw_row
from tests.test_ingest import obj

RAW = [raw_row(1, "Jan 10, 2024, 7:00:00 AM", "Run", 5.0, 1500.0), raw_row(2, "Feb 20, 2024, 7:00:00 AM", "Run", 8.0, 2500.0),
       raw_row(2, "Feb 20, 2024, 7:00:00 AM", "Run", 8.0, 2500.0), raw_row(3, None, "Walk", 1.0, 900.0, athlete_id=2)]
FILES = [("a.json", 1, "2024-03-02 09:00:00", json.dumps([obj(4, start="2024-03-01T07:00:00Z"), obj(5, start="2024-01-20T07:00:00Z"), obj(1)])),
         ("b.json", 1, "2024-04-02 09:00:00", json.dumps([obj(6, start="2024-02-28T07:00:00Z"), obj(7, start="2024-04-01T07:00:00Z"), obj(4, name="copy")])),
         ("c.json", 2, "2024-04-03 09:00:00", '[{"id": 8}')]
EXPORT = "﻿Activity ID,Activity Date,Activity Name,Distance,Distance\r\n9,\"Mar 1, 2024, 8:00:00 AM\",\"a \"\"b\"\",\nc\",5,5000\r\n1,,x,,\r\n,,no id,,\r\n"


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_many_changes_by_key_are_written_into_their_months(spark, work):
    rows = lambda *r: spark.createDataFrame([(i, date.fromisoformat(d)) for i, d in r], "id long, day date")
    table = MonthlyTable(spark, f"{work}/t", rows((1, "2024-01-05")).schema, differences.month_start("day"), key="id")
    table.replace(rows(*[(i, "2024-01-05") for i in range(10)]))
    for i, day in enumerate(["2024-02-01", "2024-01-07", "2024-02-09", "2024-03-01"]):
        table.put(rows((i, day), (i, day)), rows((i, day)))
        assert len(table.read().where(F.col("id") == i).where(F.col("day") == day).collect()) == 2 and table.read().count() == 11 + i
    assert table.months() == {"m2024-01": "v-00000005", "m2024-02": "v-00000005", "m2024-03": "v-00000006"}  # written anew after the third change

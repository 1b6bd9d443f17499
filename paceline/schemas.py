"""Declared schemas of the inputs.  Inputs are never schema-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()

#: The raw activity table: export-style columns in lower case plus the
#: account the row was loaded for.  Order is the table's column order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("activity_id", _L),
    ("activity_date", _S),
    ("activity_name", _S),
    ("activity_type", _S),
    ("activity_description", _S),
    ("distance_km", _D),
    ("distance_m", _D),
    ("elapsed_time", _D),
    ("moving_time", _D),
    ("elevation_gain", _D),
    ("elevation_loss", _D),
    ("elevation_low", _D),
    ("elevation_high", _D),
    ("average_speed", _D),
    ("max_speed", _D),
    ("average_heart_rate", _D),
    ("max_heart_rate", _D),
    ("relative_effort", _D),
    ("calories", _D),
    ("activity_gear", _S),
    ("filename", _S),
    ("commute", _B),
    ("flagged", _D),
    ("from_upload", _D),
    ("average_grade", _D),
    ("max_grade", _D),
    ("grade_adjusted_distance", _D),
    ("average_grade_adjusted_pace", _D),
    ("average_elapsed_speed", _D),
    ("dirt_distance", _D),
    ("total_steps", _D),
    ("carbon_saved", _D),
    ("competition", _S),
    ("long_run", _S),
    ("athlete_id", _L),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

#: The 19 fields the loader reads from each API activity object.  Every
#: measure is a double so that ``12`` and ``12.0`` read alike; the id is read
#: as a wide decimal for the same reason and cast to long afterwards.
API_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.DecimalType(38, 6)),
    ("name", _S),
    ("type", _S),
    ("start_date_local", _S),
    ("distance", _D),
    ("moving_time", _D),
    ("elapsed_time", _D),
    ("total_elevation_gain", _D),
    ("max_speed", _D),
    ("average_heartrate", _D),
    ("max_heartrate", _D),
    ("suffer_score", _D),
    ("calories", _D),
    ("gear_id", _S),
    ("commute", _B),
    ("flagged", _B),
    ("manual", _B),
    ("average_grade", _D),
    ("max_grade", _D),
]
API_OBJECT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in API_FIELDS])
API_READ_KEYS = [n for n, _ in API_FIELDS]

#: Landed API files as they arrive: one row per fetched file.
API_BATCH_SCHEMA = T.StructType([
    T.StructField("file_name", _S, False),
    T.StructField("athlete_id", _L, False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", _S, False),
])

#: Bulk CSV exports: one row per exported file.
EXPORT_SCHEMA = T.StructType([
    T.StructField("file_name", _S, False),
    T.StructField("athlete_id", _L, False),
    T.StructField("exported_at", T.TimestampType(), False),
    T.StructField("content", _S, False),
])

"""Landed activity-API files: validation, parsing, landing as JSON Lines, key drift.

An API file is one JSON array of activity objects.  Files are the unit of
parallelism: each file row is parsed by one task with ``from_json`` and its
elements are exploded with their array position, so a load spreads over as
many tasks as there are files.  Re-landing the elements as JSON Lines lets
later loads split a large file across tasks too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.schemas import API_FIELDS, API_OBJECT_SCHEMA, API_READ_KEYS

#: Characters JSON treats as white space around a value.
WHITE_SPACE = " \t\r\n"

#: File statuses.
OK, EMPTY, MALFORMED = "ok", "empty", "malformed"


def distinct_files(batches: DataFrame) -> DataFrame:
    """One row per file name; rows sharing a file name are copies of one file."""
    return batches.dropDuplicates(["file_name"])


def _element_count() -> Column:
    """Elements of the outermost JSON array; NULL for anything that is not an array.

    Spark's JSON functions stop reading at the end of the first value.  So a body must also be the only element of an
    array around it, and the first of two when another follows; text after its value breaks one or the other.
    """
    around = lambda end: F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(end)))
    whole = (around("]") == 1) & (around(",0]") == 2)
    return F.when(whole, F.json_array_length("body")).cast("long")


def api_file_validation(batches: DataFrame) -> DataFrame:
    """Classify each distinct file as a non-empty array, an empty array or malformed.

    Copies of a file are removed after its elements are counted, so no body is shuffled.
    """
    status = file_status(F.col("element_count"))
    counted = batches.select("file_name", "athlete_id", "fetched_at", _element_count().alias("element_count"))
    return distinct_files(counted).select("file_name", "athlete_id", "fetched_at", status.alias("status"), "element_count")


def malformed_files(batches: DataFrame) -> DataFrame:
    """The file rows whose body is not a JSON array (for quarantine)."""
    return distinct_files(batches.where(_element_count().isNull()))


def _all_elements(batches: DataFrame) -> DataFrame:
    """The elements of every valid file, parsed where it lies; those of copied files are repeated."""
    arr = F.from_json(F.col("body"), T.ArrayType(T.StringType()))
    return batches.where(_element_count().isNotNull()).select(
        "file_name", "athlete_id", "fetched_at", F.posexplode(arr).alias("position", "element"))


def _once(rows: DataFrame) -> DataFrame:
    """One row for each element of each file."""
    return rows.dropDuplicates(["file_name", "position"])


def api_elements(batches: DataFrame) -> DataFrame:
    """Every array element of every valid file as raw JSON text, with its position."""
    return _once(_all_elements(batches))


def _typed(obj: Column) -> list[Column]:
    out = []
    for name, dtype in API_FIELDS:
        c = obj[name]
        out.append((c.cast("long") if name == "id" else c).alias(name))
    return out


def api_activity_rows(batches: DataFrame) -> DataFrame:
    """One typed row per activity object of every valid file, keeping file and position.

    Fields are read with the declared schema: a missing key or JSON null is
    NULL, unknown keys are ignored, numbers read alike whether written 12 or
    12.0.  No deduplication.
    """
    return _activity_rows(batches)


def api_rows_with_keys(batches: DataFrame) -> DataFrame:
    """``api_activity_rows`` with ``given_keys``: the keys that the object has with a value other than null."""
    values = F.from_json("element", T.MapType(T.StringType(), T.StringType()))
    given = F.map_filter(values, lambda key, value: value.isNotNull() & key.isin(*API_READ_KEYS))
    return _activity_rows(batches, F.map_keys(given).alias("given_keys"))


def _activity_rows(batches: DataFrame, *more: Column) -> DataFrame:
    obj = F.from_json(F.col("element"), API_OBJECT_SCHEMA)
    return _once(_all_elements(batches).select(
        "file_name", F.col("position").cast("int").alias("position"), "athlete_id", "fetched_at", *_typed(obj), *more))


def parsed_files(batches: DataFrame) -> DataFrame:
    """The rows of ``parse_files`` for each distinct file."""
    return _once(parse_files(batches))


def parse_files(batches: DataFrame) -> DataFrame:
    """Every file parsed once, where it lies: its ``element_count`` and a typed row for each element.

    Empty and malformed files have one row without a position; malformed ones have no element count and
    keep their text as ``broken_body``.  Copied files are repeated.
    """
    counted = batches.select("file_name", "athlete_id", "fetched_at", "body", _element_count().alias("element_count"))
    elements = F.when(F.col("element_count") > 0, F.from_json("body", T.ArrayType(T.StringType())))
    rows = counted.select("file_name", "athlete_id", "fetched_at", "element_count", F.when(F.col("element_count").isNull(), F.col("body")).alias("broken_body"),
                          F.posexplode_outer(elements).alias("position", "element"))
    return rows.select("file_name", F.col("position").cast("int").alias("position"), "athlete_id", "fetched_at", "element_count", "broken_body",
                       *_typed(F.from_json("element", API_OBJECT_SCHEMA)))


def file_status(element_count: Column) -> Column:
    return F.when(element_count.isNull(), F.lit(MALFORMED)).when(element_count == 0, F.lit(EMPTY)).otherwise(F.lit(OK))


#: Fields added to each landed element.
LANDING_FIELDS = ["file_name", "fetched_at", "position"]

LANDED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
     T.StructField("position", T.IntegerType())]
    + list(API_OBJECT_SCHEMA.fields))


def landing_lines(batches: DataFrame) -> DataFrame:
    """Each element of each valid file as one JSON line: its own keys unchanged,
    then file_name, fetched_at and position."""
    el = api_elements(batches)
    inner = F.expr("substring(trim(element), 2, length(trim(element)) - 2)")
    head = F.when(F.trim(inner) == "", F.lit("")).otherwise(F.concat(inner, F.lit(",")))
    tail = F.expr("substring(to_json(struct(file_name, fetched_at, position)), 2)")
    return el.select(F.concat(F.lit("{"), head, tail).alias("value"))


def land_api_batches(batches: DataFrame, location: str) -> None:
    """Write all elements as JSON Lines, replacing the previous landing entirely."""
    landing_lines(batches).write.mode("overwrite").text(location)


def read_landed(spark: SparkSession, location: str) -> DataFrame:
    """Read a JSON Lines landing back with the declared fields."""
    df = spark.read.schema(LANDED_SCHEMA).json(location)
    return df.select("file_name", "position", "fetched_at", *_typed(F.struct(*API_READ_KEYS)))


def api_unknown_keys(batches: DataFrame) -> DataFrame:
    """Every top-level key seen in valid files: whether the load reads it, and how often."""
    objects = _once(_all_elements(batches).select("file_name", "position", F.json_object_keys("element").alias("keys")))
    keys = objects.select("file_name", F.explode("keys").alias("key_name"))
    return (keys.groupBy("key_name")
            .agg(F.count(F.lit(1)).alias("object_count"),
                 F.count_distinct("file_name").alias("file_count"))
            .select("key_name", F.col("key_name").isin(*API_READ_KEYS).alias("is_read"),
                    "object_count", "file_count"))

"""One CSV export per athlete, written from the raw table and read back by many tasks.

A file holds all rows of an athlete and may be far larger than one task can take, so Spark reads it in blocks of
lines.  Whether a line lies inside a quoted field depends on all quotes before it.  In files of several blocks the quotes
of each block are therefore counted first, and only records that blocks share are put together by a shuffle.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.schemas import RAW_COLUMNS, RAW_SCHEMA
from paceline.sources.export_csv import EXPORT_COLUMNS, export_records, typed_columns

#: The folder of a file names its athlete.
OWNER = "athlete_id"


def _title(column: str) -> str:
    return {"activity_id": "Activity ID", "distance_km": "Distance", "distance_m": "Distance"}.get(column, column.replace("_", " ").title())


HEADER = ",".join(map(_title, EXPORT_COLUMNS))


def _field(column: str) -> Column:
    text = F.col(column).cast("string")
    if not isinstance(RAW_SCHEMA[column].dataType, T.StringType):
        return F.coalesce(text, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[",\r\n]'), quoted).otherwise(text), F.lit(""))


def write_archive(raw: DataFrame, folder: str) -> None:
    """Write one UTF-8 CSV file per athlete to ``folder/athlete_id=<id>/``, repeated rows included.

    NULL and empty text are both an empty field.  A task writes a file as a sorted stream and holds none of it.
    """
    records = raw.select(OWNER, F.lit(1).alias("place"), F.concat_ws(",", *map(_field, EXPORT_COLUMNS)).alias("value"))
    headers = raw.select(OWNER).distinct().select(OWNER, F.lit(0).alias("place"), F.lit(HEADER).alias("value"))
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (headers.unionByName(records).repartition(tasks, OWNER).sortWithinPartitions(OWNER, "place").select(OWNER, "value")
     .write.mode("overwrite").option("lineSep", "\n").partitionBy(OWNER).text(folder))


_RECORDS = "file string, block long, athlete_id long, header string, record string, part int"
#: What a text holds: a whole record, the rest of one that an earlier block starts, or the start of one that the block leaves open.
WHOLE, REST, START = 0, 1, 2


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block and batch: how many quotes it has, and its first line there."""
    for n, rows in enumerate(frames):
        quotes = rows["value"].str.count('"')
        yield rows.assign(quotes=quotes, batch=n).groupby(["file", "block", "batch"], sort=False, as_index=False).agg(quotes=("quotes", "sum"), first_line=("value", "first"))


def _records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of each block, and what it has of records that other blocks share.  One record is held at a time."""
    place, owner, header, is_open, part, held = (None, None), None, None, False, WHOLE, []
    for rows in frames:
        found = []
        for file, block, of, was_open, first_line, line in zip(*(rows[c] for c in ["file", "block", OWNER, "is_open", "header", "value"])):
            odd = line.count('"') % 2 == 1
            if (file, block) != place:
                if held:
                    found.append((*place, owner, header, "\n".join(held), part or START))
                place, owner, held = (file, block), of, []
                if block == 0:
                    header, is_open, part = line, odd, WHOLE
                    continue
                header, is_open = first_line, bool(was_open)
                part = REST if is_open else WHOLE
            held.append(line)
            is_open ^= odd
            if not is_open:
                found.append((file, block, of, header, "\n".join(held), part))
                part, held = WHOLE, []
        yield pd.DataFrame(found, columns=["file", "block", OWNER, "header", "record", "part"], dtype=object)
    if held:
        yield pd.DataFrame([(*place, owner, header, "\n".join(held), part or START)], columns=["file", "block", OWNER, "header", "record", "part"], dtype=object)


def split_records(spark: SparkSession, folder: str) -> DataFrame:
    """(athlete_id, header, record) of every record of every file; a record keeps its line breaks.

    Blocks are as large as ``spark.sql.files.maxPartitionBytes``.  Quotes must stand only around fields and doubled in them.
    Files of one block are read once.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    file = F.col("_metadata.file_path")
    owner = F.regexp_extract(file, rf"/{OWNER}=(-?\d+)/", 1).try_cast("long")
    lines = text.select(file.alias("file"), F.col("_metadata.file_block_start").alias("block"), owner.alias(OWNER), "value",
                        (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias("is_cut"))

    counted = lines.where("is_cut").select("file", "block", "value").mapInPandas(_blocks, "file string, block long, batch long, quotes long, first_line string")
    blocks = counted.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.min_by("first_line", "batch").alias("first_line"))
    in_order = Window.partitionBy("file").orderBy("block")
    before = F.sum("quotes").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    later = blocks.select("file", "block", (before % 2 == 1).alias("is_open"), F.first("first_line").over(in_order).alias("header")).where("block > 0")

    # One row for each further block of a large file; the lines stay where they are and keep their order.
    found = lambda of: of.join(F.broadcast(later), ["file", "block"], "left").mapInPandas(_records, _RECORDS)
    whole = found(lines).where(F.col("part") == WHOLE).select(OWNER, "header", "record")
    return whole.unionByName(_joined(found(lines.where("is_cut")).where(F.col("part") != WHOLE)))


def _joined(pieces: DataFrame) -> DataFrame:
    """Records put together from what each block has of them; a group is as large as one record."""
    start = F.max(F.when(F.col("part") == START, F.col("block"))).over(Window.partitionBy("file").orderBy("block", "part"))
    found = F.array_sort(F.collect_list(F.struct("block", "record")))
    return pieces.withColumn("start", start).groupBy("file", "start", OWNER, "header").agg(found.alias("pieces")).select(
        OWNER, "header", F.array_join("pieces.record", "\n").alias("record"))


def _parse_records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)
    for rows in frames:
        found = []
        for (owner, header), part in groupby(zip(rows[OWNER], rows["header"], rows["record"]), key=itemgetter(0, 1)):
            text = "\n".join([header.rstrip("\r"), *(record for _, _, record in part)])
            found += [(*map(record.get, EXPORT_COLUMNS), owner) for record in export_records(text)]
        yield pd.DataFrame(found, columns=[*EXPORT_COLUMNS, OWNER], dtype=object)


def restore(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows that the files of an archive hold; empty fields are NULL."""
    text = T.StructType([*(T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS), T.StructField(OWNER, T.LongType())])
    return split_records(spark, folder).mapInPandas(_parse_records, text).select(*typed_columns(), OWNER).select(*RAW_COLUMNS)

"""What changed between two versions of a table, month by month.

Versions are compared as collections of whole rows: NULLs equal each other and repeats count.
Checksums that do not depend on row order find the months that differ, so rows are only
matched with each other there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions import month_start

MONTH = "month_start_date"


def row_differences(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each different row that one version has more often, with ``n_stored`` and ``n_wanted``."""
    both = stored.withColumns({"n_stored": F.lit(1), "n_wanted": F.lit(0)}).unionByName(
        wanted.withColumns({"n_stored": F.lit(0), "n_wanted": F.lit(1)}))
    return both.groupBy(*stored.columns).agg(F.sum("n_stored").alias("n_stored"), F.sum("n_wanted").alias("n_wanted")).where("n_stored <> n_wanted")


def month_checksums(rows: DataFrame, month: Column) -> DataFrame:
    """(month_start_date, n, checksum) of each month; rows without a month form one of their own."""
    # Hashes skip NULLs, so where they stand is hashed too.
    row = F.xxhash64(*rows.columns, F.array(*[F.col(c).isNull() for c in rows.columns]))
    return rows.groupBy(month.alias(MONTH)).agg(F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(20,0)")).alias("checksum"))


def changed_months(stored: DataFrame, wanted: DataFrame, month: Column) -> DataFrame:
    """The months (month_start_date) in which the versions differ."""
    both = month_checksums(stored, month).unionByName(month_checksums(wanted, month))
    same = (F.count(F.lit(1)) == 2) & (F.min("n") == F.max("n")) & (F.min("checksum") == F.max("checksum"))
    return both.groupBy(MONTH).agg(same.alias("same")).where(~F.col("same")).select(MONTH)


def in_months(rows: DataFrame, months: DataFrame, month: Column) -> DataFrame:
    """The rows whose month is among ``months``, a table bounded by the calendar."""
    chosen = F.broadcast(months.select(F.col(MONTH).alias("chosen_month")))
    return rows.join(chosen, month.eqNullSafe(F.col("chosen_month")), "left_semi")


def month_changes(stored: DataFrame, wanted: DataFrame, months: DataFrame, month: Column) -> DataFrame:
    """Per changed month: rows that the stored version has too many, those it lacks, and all wanted rows."""
    there = in_months(wanted, months, month)
    found = row_differences(in_months(stored, months, month), there).groupBy(month.alias(MONTH)).agg(
        F.sum(F.greatest(F.col("n_stored") - F.col("n_wanted"), F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(F.col("n_wanted") - F.col("n_stored"), F.lit(0))).alias("rows_added"))
    after = there.groupBy(month.alias("wanted_month")).agg(F.count(F.lit(1)).alias("rows_after"))
    return found.join(after, F.col(MONTH).eqNullSafe(F.col("wanted_month")), "left").select(
        MONTH, "rows_removed", "rows_added", F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))


def activity_month() -> Column:
    """The month of a fact row."""
    return month_start("activity_date")

"""A stored table whose months can be replaced without touching the files of others.

Each change writes its rows to a new version folder and then a small listing that says
which versions hold each month.  Readers take the latest committed listing, so they see a
change as a whole or not at all.  One writer at a time.

Whole months can be replaced, or single rows by their key.  The latter leaves the files of
their months alone: the change notes the keys whose older rows no longer count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators.differences import MONTH, in_months
from paceline.sources.raw_store import committed_folders

#: Partition columns of the stored files.
VERSION, LABEL = "table_version", "table_month"
#: Marks a version in the listing that has keys whose older rows no longer count.
OUTDATED = "outdated"
#: The table is written anew once changes by key amount to this share of its rows.
REWRITE_SHARE = 0.5


def _label(month: Column) -> Column:
    return F.coalesce(F.date_format(month, "'m'yyyy-MM"), F.lit("undated"))


class MonthlyTable:
    """``month``: the first day of a row's month, NULL for rows without a date; ``key``: the column that ``put`` goes by."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, month: Column, key: str | None = None):
        self.spark, self.root, self.schema, self.month, self.key = spark, root.rstrip("/"), schema, month, key

    def _versions(self) -> list[str]:
        return committed_folders(self.spark, f"{self.root}/months")

    def _listing(self) -> list[tuple[str, str]]:
        """(label, version) of all that is current; bounded by the calendar and the changes since the last rewriting."""
        found = self._versions()
        return sorted(((r[LABEL], r[VERSION]) for r in self.spark.read.parquet(found[-1]).collect()), key=lambda r: r[1]) if found else []

    def months(self) -> dict[str, str]:
        """The latest version that holds rows of each month."""
        return {label: version for label, version in self._listing() if label != OUTDATED}

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self, months: DataFrame | None = None) -> DataFrame:
        """The table as the last change left it, or only the files of some months (month_start_date)."""
        wanted = None if months is None else {r[0] for r in months.select(_label(F.col(MONTH))).collect()}
        listing = [(label, version) for label, version in self._listing() if wanted is None or label in wanted | {OUTDATED}]
        outdated = [version for label, version in listing if label == OUTDATED]
        rows = self._files(listing)
        if outdated:
            rows = rows.join(self._outdated(outdated), (F.col(self.key) == F.col("outdated_key")) & (F.col(VERSION) < F.col("since")), "left_anti")
        return rows.select(*self.schema.names)

    def _files(self, listing: list[tuple[str, str]]) -> DataFrame:
        """The stored rows of the listed months and versions, outdated ones included."""
        stored = T.StructType([*self.schema.fields, T.StructField(VERSION, T.StringType()), T.StructField(LABEL, T.StringType())])
        by_version: dict[str, list[str]] = {}
        for label, version in listing:
            if label != OUTDATED:
                by_version.setdefault(version, []).append(label)
        if not by_version:
            return self.spark.createDataFrame([], stored)
        current = F.lit(False)
        for version, labels in by_version.items():
            current = current | (F.col(VERSION) == version) & F.col(LABEL).isin(labels)
        return self.spark.read.schema(stored).parquet(f"{self.root}/data").where(current)

    def _outdated(self, versions: list[str]) -> DataFrame:
        schema = T.StructType([T.StructField("outdated_key", self.schema[self.key].dataType), T.StructField("since", T.StringType())])
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/outdated/{v}" for v in versions])

    def replace(self, rows: DataFrame, months: DataFrame | None = None) -> None:
        """Put ``rows`` in place of ``months`` (month_start_date), or of the whole table.

        Rows of other months are left out.  A month without new rows ends empty.
        """
        kept = []
        if months is not None:
            gone = {r[0] for r in months.select(_label(F.col(MONTH))).collect()}
            kept = [(label, version) for label, version in self._listing() if label not in gone]
            rows = in_months(rows, months, self.month)
        version = self._next_version()
        self._commit(version, [*kept, *self._write(rows, version)])

    def put(self, rows: DataFrame, keys: DataFrame) -> None:
        """Put ``rows`` in place of all stored rows that have one of ``keys``, without writing the rest of their months."""
        version = self._next_version()
        keys.select(F.col(self.key).alias("outdated_key")).distinct().withColumn("since", F.lit(version)) \
            .write.mode("overwrite").parquet(f"{self.root}/outdated/{version}")
        listing = [*self._listing(), (OUTDATED, version), *self._write(rows, version)]
        self._commit(version, listing)
        outdated = [v for label, v in listing if label == OUTDATED]
        changes = self._outdated(outdated).count() + self._files(listing).where(F.col(VERSION).isin(outdated)).count()
        if changes > REWRITE_SHARE * self._files(listing).count():
            self.replace(self.read())

    def _next_version(self) -> str:
        return f"v-{len(self._versions()) + 1:08d}"

    def _write(self, rows: DataFrame, version: str) -> list[tuple[str, str]]:
        """Store rows under a version; returns what it adds to the listing."""
        place = f"{self.root}/data/{VERSION}={version}"
        # Rows are dealt out by month; adaptive execution splits large months over several tasks and joins small ones.
        rows.select(*self.schema.names).withColumn(LABEL, _label(self.month)).hint("rebalance", F.col(LABEL)) \
            .write.mode("overwrite").partitionBy(LABEL).parquet(place)
        stored = T.StructType([*self.schema.fields, T.StructField(LABEL, T.StringType())])
        return [(r[0], version) for r in self.spark.read.schema(stored).parquet(place).select(LABEL).distinct().collect()]

    def _commit(self, version: str, listing: list[tuple[str, str]]) -> None:
        self.spark.createDataFrame(listing, f"{LABEL} string, {VERSION} string").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/months/{version}")

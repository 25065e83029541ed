"""A trip store whose months can be replaced by corrected deliveries.

Every stored version of a month has a folder of its own, and a log says which one counts. A replacement is
written first and takes effect with one row of the log, so readers see a month old or new, never mixed, and a
run that stops midway changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from farelens.operators.cleaning import dedupe_copies
from farelens.sources.tables import TRIP_SCHEMA

LOG_SCHEMA = "version int, folder string, months map<string,bigint>"
REPORT_SCHEMA = (
    "month string, status string, rows_before bigint, added bigint, removed bigint, changed bigint, rows_after bigint"
)


def compare_versions(before: DataFrame, after: DataFrame, key: str, month: str) -> DataFrame:
    """Per month: rows of both versions, and rows added, removed and changed (nulls are equal to nulls).

    ``key`` must not repeat within a version.
    """
    columns = [c for c in before.columns if c not in (key, month)]

    def version(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, month, F.struct(*columns).alias(name))

    both = version(before, "old").join(version(after, "new"), [key, month], "full")

    def count(condition: Column, name: str) -> Column:
        return F.count_if(condition).alias(name)

    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.groupBy(F.col(month).alias("month")).agg(
        count(old, "rows_before"), count(~old, "added"), count(~new, "removed"),
        count(old & new & ~F.col("old").eqNullSafe(F.col("new")), "changed"), count(new, "rows_after"),
    )


class MonthStore:
    """Trips by delivery month, below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def held(self) -> dict[str, tuple[str, int]]:
        """Folder and row count of each month's current version."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(os.path.join(self.root, "log"))
        except AnalysisException:
            return {}
        entries = log.select("version", "folder", F.explode("months").alias("month", "rows"))
        latest = entries.groupBy("month").agg(F.max_by(F.struct("folder", "rows"), "version").alias("at"))
        return {r["month"]: tuple(r["at"]) for r in latest.collect()}

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The current trips, of all months or of some."""
        folders = [
            os.path.join(self.root, folder, f"source_month={m}") for m, (folder, _) in self.held().items() if months is None or m in months
        ]
        if not folders:
            return self.spark.createDataFrame([], TRIP_SCHEMA)
        fields = [f for f in TRIP_SCHEMA.fields if f.name != "source_month"]
        trips = self.spark.read.schema(type(TRIP_SCHEMA)(fields)).parquet(*folders)
        month = F.regexp_extract(F.col("_metadata.file_path"), "source_month=([^/]*)", 1)
        return trips.select("*", month.alias("source_month")).select(*TRIP_SCHEMA.names)

    def stage(self, delivery: DataFrame) -> tuple[str, DataFrame]:
        """Write a delivery beside the current months; it doesn't count until it is committed."""
        folder = uuid.uuid4().hex[:12]
        path = os.path.join(self.root, folder)
        trips = dedupe_copies(delivery.select(*TRIP_SCHEMA.names)).hint("rebalance", "source_month")
        trips.write.partitionBy("source_month").parquet(path)
        schema = TRIP_SCHEMA.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")
        return folder, self.spark.read.schema(schema).parquet(path).select(*TRIP_SCHEMA.names)

    def commit(self, version: int, folder: str, months: dict[str, int]) -> None:
        """Make the staged months the current ones, all at once."""
        entry = self.spark.createDataFrame([(version, folder, months)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "log"))

    def replace(self, delivery: DataFrame) -> DataFrame:
        """Store delivered months in place of those held, and report what changed for every month held afterwards.

        A delivered month replaces the held one entirely; repeated copies in it count once. Months that weren't
        held are stored too, with the status 'new'. Only delivered months are read and compared.
        """
        held = self.held()
        months = [r[0] for r in delivery.select("source_month").distinct().collect()]
        rows = []
        if months:
            folder, staged = self.stage(delivery)
            found = compare_versions(self.read(months) if held else staged.limit(0), staged, "trip_id", "source_month").collect()
            rows = [(r["month"], "replaced" if r["month"] in held else "new", *tuple(r)[1:]) for r in found]
            version = self._last_version() + 1
            self.commit(version, folder, {r["month"]: r["rows_after"] for r in found})
        kept = [(m, "kept", n, 0, 0, 0, n) for m, (_, n) in held.items() if m not in months]
        return self.spark.createDataFrame(sorted(rows + kept), REPORT_SCHEMA)

    def _last_version(self) -> int:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(os.path.join(self.root, "log"))
        except AnalysisException:
            return 0
        return log.agg(F.max("version")).first()[0] or 0

"""Versioned stores for datasets and models, and an append-only metrics history.

Each store is a folder under the session's working root with a ``manifest``
table. A new snapshot of a name is written under ``<name>/v=<version>``
with the next version number, never overwriting an earlier one, and one
manifest row is appended. Readers find versions through the manifest only,
so a partially written snapshot without a manifest row is never used.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from farelens.session import work_root

MANIFEST_SCHEMA = (
    "name string, version int, kind string, path string, row_count bigint, "
    "column_names array<string>, active_features array<string>, created_at timestamp_ntz"
)


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "store"):
        self.spark = spark
        self.root = root or os.path.join(work_root(spark), name)

    @property
    def manifest_path(self) -> str:
        return os.path.join(self.root, "manifest")

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def latest_version(self, name: str) -> int:
        row = self.manifest().where(F.col("name") == name).agg(F.max("version").alias("v")).first()
        return int(row["v"]) if row and row["v"] is not None else 0

    def latest_path(self, name: str) -> str | None:
        v = self.latest_version(name)
        if v == 0:
            return None
        return self.manifest().where((F.col("name") == name) & (F.col("version") == v)).first()["path"]

    def _append(self, name: str, version: int, kind: str, path: str, row_count: int | None,
                columns: list[str], active: list[str]) -> DataFrame:
        row = [(name, version, kind, path, row_count, columns, active, dt.datetime.now())]
        entry = self.spark.createDataFrame(row, MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return entry

    def write_dataset(self, name: str, df: DataFrame, active_features: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the next version of ``name``; return the appended manifest row.

        Every attempt writes a folder of its own, and the manifest row names the one that counts.
        """
        version = self.latest_version(name) + 1
        path = os.path.join(self.root, name, f"v={version}-{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").parquet(path)
        count = self.spark.read.parquet(path).count()
        return self._append(name, version, "dataset", path, count, list(df.columns), list(active_features or []))

    def save_model(self, name: str, model, active_features: list[str] | None = None) -> tuple[int, str]:
        """Store a fitted model as the next version of ``name``."""
        version = self.latest_version(name) + 1
        path = os.path.join(self.root, name, f"v={version}-{uuid.uuid4().hex[:8]}")
        model.save(self.spark, path)
        self._append(name, version, "model", path, None, [], list(active_features or model.features))
        return version, path


def metrics_history_path(spark: SparkSession) -> str:
    return os.path.join(work_root(spark), "metrics_history")


HISTORY_SCHEMA = "run_id string, recorded_at timestamp_ntz, scope string, subject string, period string, metric string, value double"


def append_metrics(spark: SparkSession, run_id: str, scope: str, wide: DataFrame, subject_col: str | None,
                   period_col: str | None, path: str | None = None) -> DataFrame:
    """Append wide metric rows in long form: one row per (subject, period, metric)."""
    keys = [c for c in (subject_col, period_col) if c]
    metrics = [c for c, t in wide.dtypes if c not in keys and t in ("double", "float", "int", "bigint", "boolean")]
    stack = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    long = wide.select(
        F.lit(run_id).alias("run_id"),
        F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("recorded_at"),
        F.lit(scope).alias("scope"),
        (F.col(subject_col).cast("string") if subject_col else F.lit(None).cast("string")).alias("subject"),
        (F.col(period_col).cast("string") if period_col else F.lit(None).cast("string")).alias("period"),
        stack,
    )
    long.write.mode("append").parquet(path or metrics_history_path(spark))
    return long

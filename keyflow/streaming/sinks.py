"""Exactly-once outputs for micro-batches.

``ChangelogSink`` is a ``foreachBatch`` writer for update-mode results: each
batch goes to its own attempt folder and counts only once a readable commit
marker for its batch id exists.  A batch that Spark replays after a failure
finds the marker and is skipped; a half-written attempt, or a marker whose
write died half way, is never read.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.tables import latest_by_key

_MARKER = "batch_id long, attempt string"


class ChangelogSink:
    """Publish each micro-batch of updates once, under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        try:
            markers = spark.read.schema(_MARKER).json(f"{self.path}/_commits/{batch_id}/*")
            return markers.limit(1).count() > 0
        except AnalysisException:
            return False

    def write_attempt(self, batch: DataFrame, batch_id: int) -> str:
        """Write the batch's rows to a fresh attempt folder (not yet visible to readers)."""
        attempt = "a" + uuid.uuid4().hex[:16]
        batch.write.parquet(f"{self.path}/data/batch_id={batch_id}/attempt={attempt}")
        return attempt

    def commit(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        """Make one attempt the batch's published rows (a marker folder of its own per attempt)."""
        marker = spark.createDataFrame([(int(batch_id), attempt)], _MARKER)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.path}/_commits/{batch_id}/{attempt}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.committed(spark, batch_id):
            return
        self.commit(spark, batch_id, self.write_attempt(batch, batch_id))


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """All committed update rows, with their ``batch_id``."""
    path = path.rstrip("/")
    data = spark.read.parquet(f"{path}/data")
    commits = spark.read.schema(_MARKER).json(f"{path}/_commits/*/*")
    return (data.withColumn("batch_id", F.col("batch_id").cast("long"))
            .join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt"))


def current_rows(changelog: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key, the row of the last committed batch that updated it."""
    return latest_by_key(changelog, key, values, order="batch_id").select(key, *values)

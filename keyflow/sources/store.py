"""Tables kept between runs, replaced as a whole version per run.

Each run writes a complete new version of its tables into a fresh folder and
then a commit marker naming the run, in a marker folder of its own.  Readers
take the highest committed version; a run whose id is already committed is
skipped, so repeating a run changes nothing, and a run that died before (or
while) writing its marker leaves no trace in the tables readers see.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_MARKER = "version long, run_id string, folder string"


class VersionedStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _markers(self) -> DataFrame:
        """Commit markers, one small row for each committed run."""
        try:
            return self.spark.read.schema(_MARKER).json(f"{self.path}/_commits/*")
        except AnalysisException:
            return self.spark.createDataFrame([], _MARKER)

    def committed(self, run_id: str) -> bool:
        return not self._markers().where(F.col("run_id") == run_id).isEmpty()

    def newest(self) -> Row | None:
        """The newest commit marker: version, run_id and folder."""
        return self._markers().orderBy(F.desc("version")).first()

    def latest(self) -> tuple[int, str | None]:
        top = self.newest()
        return (top["version"], top["folder"]) if top else (0, None)

    def read(self, name: str) -> DataFrame | None:
        """The latest committed version of table ``name`` (None before the first run)."""
        _, folder = self.latest()
        return None if folder is None else self.spark.read.parquet(f"{folder}/{name}")

    def read_all(self, name: str) -> DataFrame | None:
        """What all committed runs appended to ``name``."""
        if self.newest() is None:
            return None
        runs = self._markers().select(F.substring_index("folder", "/", -1).alias("run"))
        return self.spark.read.parquet(f"{self.path}/{name}").join(runs, "run", "left_semi").drop("run")

    def commit(self, run_id: str, tables: dict[str, DataFrame], appended: dict[str, DataFrame] | None = None) -> bool:
        """Write a new version holding ``tables``; False when ``run_id`` was already committed.

        ``appended`` tables only grow: each run adds a part to one folder of that name.
        """
        if self.committed(run_id):
            return False
        version, _ = self.latest()
        folder = f"{self.path}/v{version + 1:08d}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")
        for name, df in (appended or {}).items():
            df.write.parquet(f"{self.path}/{name}/run={folder.rsplit('/', 1)[-1]}")
        marker = self.spark.createDataFrame([(version + 1, run_id, folder)], _MARKER)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.path}/_commits/{folder.rsplit('/', 1)[-1]}")
        return True

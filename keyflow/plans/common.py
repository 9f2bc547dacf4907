"""Shared pieces of the ready-made jobs: output folders and segment sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators.segments import Segments, plan_segments
from keyflow.session import new_work_dir
from keyflow.sources.logs import read_table


def output_dir(spark: SparkSession, name: str, given: str | None) -> str:
    """The job's output folder: the caller's, or a fresh one under the shared root."""
    return given or new_work_dir(spark, name)


def segments_for(dfs: DataFrame | list[DataFrame], segments: int | Segments | None) -> Segments:
    """Segments of the arrival order: planned from the data unless a count or plan is given."""
    if isinstance(segments, Segments):
        return segments
    return plan_segments(dfs, "seq", count=segments)


def log_segments(spark: SparkSession, folder: str, names: list[str], segments: int | Segments | None) -> Segments:
    """Segments sized from the raw ``seq`` columns of logs (a cheap one-column scan, copies included)."""
    if isinstance(segments, Segments):
        return segments
    return plan_segments([read_table(spark, folder, n, ["seq"]) for n in names], "seq", count=segments)

"""Connected components of large graphs, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import new_work_dir


def stored(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """The rows, written to the shared working folder and read back: later jobs need none of what made them."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """For each node of links(a, b) that is not its component's smallest: node and that smallest node.

    Alternates two steps until nothing changes: nodes hand the smallest node
    they know to their larger neighbours, then to their smaller ones.  Each
    step is one pre-aggregated minimum and one merge join, which sends nothing
    through the driver.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    before = None
    while True:
        edges = stored(edges, "components")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
        if now == before:
            return edges
        before = now
        both = edges.union(edges.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("lowest"))
        larger = both.where("to > node").join(lowest.hint("merge"), "node").select(F.col("to").alias("node"), F.least("node", "lowest").alias("to")).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("lowest"))
        smaller = larger.join(lowest.hint("merge"), "node").where("to != lowest").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        edges = smaller.union(lowest).distinct()

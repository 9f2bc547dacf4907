"""What streams remember for each key, in Spark's own state store.

Each processor gets the rows that a micro-batch has for a key in order of
arrival, goes on from what is stored for the key and returns a row for each
record.  All rows that a batch has for one key meet in one task, so the source
has to bound what a batch reads.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The processors run inside Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Hash ranges of keys; a stream can't go on from its checkpoint with another number.
BUCKETS = 1024
_NUMBERS = {"long": "Int64", "integer": "Int32"}
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS = "spark.sql.shuffle.partitions"
_CLOSE = "spark.sql.streaming.stateStore.unloadOnCommit"


@contextmanager
def durable_state(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, in so many partitions at most; afterwards the session has its own settings again.

    A task closes its part of the state when it is done.  Left open, each part
    holds files and threads for a minute or more after its query has ended, so
    that queries run one after another use up what a process may have of them.
    """
    before = {name: spark.conf.get(name) for name in (_PROVIDER, _PARTITIONS, _CLOSE)}
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(_CLOSE, "true")
    if partitions:
        spark.conf.set(_PARTITIONS, str(min(partitions, int(before[_PARTITIONS]))))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def with_state(rows: DataFrame, key: str, processor: Processor, schema: str) -> DataFrame:
    """Apply a processor to a stream's rows, key by key.

    A call from Spark costs far more than a row, so each call takes the keys of
    one of `BUCKETS` hash ranges, whose memory is stored together.
    """
    columns, names = rows.columns, [f.name for f in T.StructType.fromDDL(schema).fields]
    types = {f.name: _NUMBERS[f.dataType.typeName()] for f in T.StructType.fromDDL(schema).fields if f.dataType.typeName() in _NUMBERS}
    own, order = columns.index(key), [columns.index(c) for c in processor.order]

    def run(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        found = [row for part in parts for row in zip(*[part[c].tolist() for c in columns])]
        found.sort(key=itemgetter(own, *order))
        stored, out = json.loads(state.get[0]) if state.exists else {}, []
        for value, new in groupby(found, itemgetter(own)):
            stored[value] = processor.apply(stored.get(value), [dict(zip(columns, row)) for row in new], out)
        state.update((json.dumps(stored),))
        yield pd.DataFrame(out, columns=names).astype(types)

    buckets = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)))
    return buckets.groupBy("_bucket").applyInPandasWithState(run, schema, "stored string", "append", GroupStateTimeout.NoTimeout)


class Processor:
    """Turns a key's new rows, in order of arrival, into result rows."""

    #: The columns that give the order of arrival.
    order = ["seq"]

    def apply(self, held: list | None, rows: list[dict], out: list[tuple]) -> list:
        """Append the result rows to ``out``; ``held`` is what the last call for the key returned, in JSON's types."""
        raise NotImplementedError


class RunningTotals(Processor):
    """Each row with its key's totals right after it.

    ``totals`` maps an output name to ``("sum", column)`` or ``("max", column)``
    of whole numbers; ``columns`` are those to return.
    """

    def __init__(self, order: list[str], totals: dict[str, tuple[str, str]], columns: list[str]):
        self.order = order
        self.totals = totals
        self.columns = columns

    def apply(self, held: list | None, rows: list[dict], out: list[tuple]) -> list:
        for row in rows:
            new = [row[column] for _, column in self.totals.values()]
            held = new if held is None else [a + b if kind == "sum" else max(a, b) for (kind, _), a, b in zip(self.totals.values(), held, new)]
            row.update(zip(self.totals, held))
            out.append(tuple(row[c] for c in self.columns))
        return held


class GroupChanges(Processor):
    """The count changes that a key's choices of a group cause: ``(seq, step, group, delta)``.

    The key's earlier group is lowered (step 0), then the new one raised (step
    1).  A choice older than one already applied changes no count; it is
    returned with delta 0, so that its group is known.
    """

    def __init__(self, group: str):
        self.group = group

    def apply(self, held: list | None, rows: list[dict], out: list[tuple]) -> list:
        for row in rows:
            seq, chosen = row["seq"], row[self.group]
            if held is not None and seq <= held[0]:
                out.append((seq, 1, chosen, 0))
                continue
            if held is not None:
                out.append((seq, 0, held[1], -1))
            out.append((seq, 1, chosen, 1))
            held = [seq, chosen]
        return held


ENRICHED = "seq long, key string, purchase string, profile string, profile_seq long"


class LiveProfiles(Processor):
    """Purchases (kind 1) with the profile (kind 0) that was live when they arrived.

    The latest profile record is kept after a delete too, so that an older one
    that comes later can't take its place.  With ``wait``, a purchase without a
    live profile waits for the key's next one, however long.
    """

    order = ["seq", "kind"]

    def __init__(self, wait: bool = False):
        self.wait = wait

    def apply(self, held: list | None, rows: list[dict], out: list[tuple]) -> list:
        latest, profile, waiting = held or (None, None, [])
        for row in rows:
            seq, key, value = row["seq"], row["key"], row["value"]
            if row["kind"] == 1 and profile is None and self.wait:
                waiting.append((seq, value))
            elif row["kind"] == 1:
                out.append((seq, key, value, profile, None if profile is None else latest))
            elif latest is None or seq > latest:
                latest, profile = seq, value
                if profile is not None:
                    out += [(number, key, purchase, profile, latest) for number, purchase in waiting]
                    waiting = []
        return [latest, profile, waiting]

"""User-defined folds per key, in arrival order.

``step(state, row) -> state`` folds one row into a tuple state starting from
``zero``.  With ``combine(a, b)``, which returns the state of folding the rows
behind ``a`` followed by those behind ``b``, a key's rows are cut into
consecutive segments that are folded side by side, so a busy key takes many
tasks.  A fold that can't be cut so needs no such function, but a busy key
takes one task as long as it does.  Either way rows come sorted and are read as
a stream, so a key of any length takes little memory, and many short keys cost
no more than their rows.  Built-in aggregates
cover the common folds (count, sum, greatest time).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keyflow.operators.scans import SEGMENT as _SEG
from keyflow.operators.scans import by_key, range_count
from keyflow.operators.segments import Segments

# The grouped functions built here run inside Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sorted_folder(key: str, names: list[str], first: Callable, step: Callable, tagged: bool = False):
    """Folds rows sorted by key and order, batch after batch; only the state of one key is held.

    ``first`` makes a state of a key's first row.  If ``tagged``, results carry
    the number of their partition.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tag = (TaskContext.get().partitionId(),) if tagged else ()
        columns = [key, *([_SEG] if tagged else []), *names]
        folding: list = []  # the key and its state
        for pdf in batches:
            done = []
            for own, row in zip(pdf[key].tolist(), pdf.itertuples(index=False)):
                if folding and folding[0] == own:
                    folding[1] = tuple(step(folding[1], row))
                else:
                    done += [(folding[0], *tag, *folding[1])] if folding else []
                    folding = [own, tuple(first(row))]
            yield pd.DataFrame(done, columns=columns)
        if folding:
            yield pd.DataFrame([(folding[0], *tag, *folding[1])], columns=columns)
    return run


def fold_by_key(df: DataFrame, key: str, order: Sequence[str], zero: tuple, step: Callable,
                combine: Callable | None, state_schema: str, segments: Segments | None = None) -> DataFrame:
    """One row per key: ``key`` and the folded state (columns of ``state_schema``).

    Rows reach ``step`` as named tuples of ``df``'s columns, in ``order``.
    Keys must be non-null.
    """
    order = list(order)
    state = T.StructType.fromDDL(state_schema)
    names = [f.name for f in state.fields]
    key_type = df.schema[key].dataType.simpleString()
    result, begin = f"{key} {key_type}, {state_schema}", lambda row: step(zero, row)
    if combine is None:
        rows = by_key(df, key, segments).sortWithinPartitions(key, *order)
        return rows.mapInPandas(_sorted_folder(key, names, begin, step), result)
    # Each partition is a range of the order, so a key's partial states follow each other as the partitions do.
    rows = df.repartitionByRange(range_count(df, segments), order[0]).sortWithinPartitions(key, *order)
    partials = rows.mapInPandas(_sorted_folder(key, names, begin, step, tagged=True), f"{key} {key_type}, {_SEG} int, {state_schema}")
    state_of = lambda row: tuple(row)[2:]
    return partials.repartition(key).sortWithinPartitions(key, _SEG).mapInPandas(
        _sorted_folder(key, names, state_of, lambda state, row: combine(state, state_of(row))), result)

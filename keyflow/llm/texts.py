"""Row-by-row text operators on Spark: bounded Arrow batches in, result columns out.

`map_texts` carries the other columns of a row along in one struct, so columns
of any name pass through untouched and no join on an id is needed afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text handed to a function at once, in bytes; a longer single text comes alone.
CHUNK_BYTES = 1 << 20
#: Rows handed to Python at once, in bytes.
BATCH_BYTES = 8 << 20


def column(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused(docs: DataFrame, name: str) -> str:
    """The name for a helper column, lengthened until the rows have no column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bounded(batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose column ``text`` holds at most max_bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = total[first - 1] if first else 0
            after = max(first + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(first, after - first)
            first = after


def small_batches(docs: DataFrame) -> DataFrame:
    """The same rows; from now on, the session hands rows to Python in batches of BATCH_BYTES at most, unless it has a setting of its own.

    A task holds several copies of a batch, on either side.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in conf.getAll:
        conf.set(name, str(BATCH_BYTES))
    return docs


def map_texts(docs: DataFrame, function: Callable[[], Callable[[pa.Array], dict]], fields: str, *,
              text: str = "text", keep: list[str] | None = None, max_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Apply a function to every text and add its results as one struct, ``result``.

    function() is called once in each task and returns what maps an Arrow array
    of texts to {field: values}; fields gives the result's schema.  The returned
    frame has the kept columns in ``row`` (all by default), the text in ``text``
    if it is kept, and ``result``; see `restored`.
    """
    keep = docs.columns if keep is None else keep
    docs = small_batches(docs)
    others = [column(c).alias(f"c{i}") for i, c in enumerate(keep) if c != text]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), column(text).cast("string").alias("text"))
    result = T._parse_datatype_string(fields)
    schema = T.StructType([rows.schema["row"], *[rows.schema["text"]] * (text in keep), T.StructField("result", result)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        work, kinds = function(), [(f.name, to_arrow_type(f.dataType)) for f in result]
        for batch in bounded(batches, max_bytes):
            found = work(batch.column("text"))
            arrays = [x if isinstance(x := found[name], pa.Array) and x.type == kind else pa.array(x, kind) for name, kind in kinds]
            columns = {"row": batch.column("row")} | ({"text": batch.column("text")} if text in keep else {})
            yield pa.RecordBatch.from_pydict(columns | {"result": pa.StructArray.from_arrays(arrays, [n for n, _ in kinds])})

    return rows.mapInArrow(run, schema)


def restored(mapped: DataFrame, columns: list[str], text: str = "text", also: dict[str, Column] | None = None) -> DataFrame:
    """The kept columns under their own names again, and others on request."""
    kept = [F.col("text" if c == text else f"row.c{i}").alias(c) for i, c in enumerate(columns)]
    return mapped.select(*kept, *[c.alias(name) for name, c in (also or {}).items()])

"""Small helpers the operators share: stored intermediate tables and Arrow conversions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcast.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under the shared folder and read it back, so that it is never computed twice.

    The files outlive the executors that wrote them, so a lost executor costs
    only the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(table: pa.Table | pa.RecordBatch, name: str) -> pa.Array:
    """One column as a single array."""
    found = table[name]
    if isinstance(found, pa.ChunkedArray):
        found = found.combine_chunks()
        return found if isinstance(found, pa.Array) else pa.concat_arrays(found.chunks)
    return found


def whole_groups(batches, keys: list[str], most_rows: int = 100_000):
    """Regroup sorted Arrow batches so that rows of equal keys always come in the same table."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < most_rows:
            continue
        table = pa.Table.from_batches(held)
        last = np.ones(rows, dtype=bool)
        for key in keys:
            values = column(table, key).to_numpy(zero_copy_only=False)
            last &= values == values[-1]
        cut = rows - int(last[::-1].argmin()) if not last.all() else 0
        if cut:
            yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), rows - cut
    if rows:
        yield pa.Table.from_batches(held)

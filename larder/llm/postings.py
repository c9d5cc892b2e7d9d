"""Pairs of rows that meet under a posting, found without spelling out every pair.

An inverted index lists rows under the values they share. Most pairs under a
long list are of no use: they are known to belong together already, or too
different for what is known of them. Both are decided here inside the tasks, on
blocks of bounded size, so only pairs worth a closer look leave them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one list that a task compares with as many others.
BLOCK_ROWS = 4096
PAIRS_AT_ONCE = 1 << 17

Columns = dict[str, np.ndarray]


def _columns(batch: pa.RecordBatch | pa.Table) -> Columns:
    """Columns as numpy arrays; lists, which must be equally long, become rows of a matrix."""
    out = {}
    for name in batch.schema.names:
        column = batch.column(name)
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        is_list = pa.types.is_list(column.type)
        values = (column.flatten() if is_list else column).to_numpy(zero_copy_only=False)
        out[name] = values.reshape(len(column), -1) if is_list and len(column) else values
    return out


def _pairs_of_cells(rows: Columns, matches: Callable[[Columns, Columns], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Compare the left rows of every cell with its right ones; rows are sorted by cell."""
    left, right = np.flatnonzero(rows["role"] & 1), np.flatnonzero(rows["role"] & 2)
    start = np.searchsorted(rows["cell"][right], rows["cell"][left])
    count = np.searchsorted(rows["cell"][right], rows["cell"][left], side="right") - start
    ends, low = np.cumsum(count), 0
    while low < len(left):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
        a = np.repeat(left[low:high], count[low:high])
        within = np.arange(len(a)) - np.repeat(ends[low:high] - count[low:high] - done, count[low:high])
        b = right[np.repeat(start[low:high], count[low:high]) + within]
        # Two open rows meet twice; the one with the smaller number counts as the left one.
        new = (rows["component"][a] != rows["component"][b]) & (~rows["is_open"][b] | (rows["row"][a] < rows["row"][b]))
        a, b = a[new], b[new]
        good = matches({k: v[a] for k, v in rows.items()}, {k: v[b] for k, v in rows.items()})
        a, b = rows["row"][a[good]], rows["row"][b[good]]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        low = high


def crossing_pairs(members: DataFrame, matches: Callable[[Columns, Columns], np.ndarray]) -> DataFrame:
    """Distinct pairs under a common posting that lie in different components and match.

    ``members`` has the bigint columns ``posting``, ``row`` and ``component``
    and whatever ``matches`` needs; it is read twice, so it should be a written
    table. ``matches`` gets the columns of both sides of many pairs and says
    which to keep. Every pair across two components is looked at: under each
    posting, the rows outside its largest component are compared with all
    others. Long lists are cut into blocks, and each pair of blocks is dealt out
    on its own. Returns ``a`` and ``b``, the smaller row first.
    """
    sizes = members.groupBy("posting", "component").agg(F.count("*").alias("n"))
    lists = sizes.groupBy("posting").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups")).where("groups > 1")
    blocks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    lists = lists.select("posting", F.col("main.component").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("n_left"), blocks(F.col("n")).alias("n_right"))
    rows = members.join(lists, "posting").withColumn("is_open", F.expr("component != main"))
    places = F.expr("""
        if(n_left = 1 and n_right = 1, array(named_struct('i', 0, 'j', 0, 'role', if(is_open, 3, 2))), concat(
            if(is_open, transform(sequence(0, n_right - 1), k -> named_struct('i', cast(pmod(xxhash64(row), n_left) as int), 'j', k, 'role', 1)), array()),
            transform(sequence(0, n_left - 1), k -> named_struct('i', k, 'j', cast(pmod(xxhash64(row), n_right) as int), 'role', 2))))
    """)
    rows = rows.withColumn("at", F.explode(places)).withColumn("cell", F.xxhash64("posting", "at.i", "at.j")).withColumn("role", F.col("at.role"))
    rows = rows.drop("posting", "main", "n_left", "n_right", "at").repartition("cell").sortWithinPartitions("cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            cells = batch.column("cell").to_numpy()
            cut = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
            if cut or (waiting and waiting[-1].column("cell")[-1].as_py() != cells[0]):
                yield from _pairs_of_cells(_columns(pa.Table.from_batches([*waiting, batch.slice(0, cut)])), matches)
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield from _pairs_of_cells(_columns(pa.Table.from_batches(waiting)), matches)

    return rows.mapInArrow(run, "a bigint, b bigint").distinct()

"""Comparing a set of queries with all rows of a table, in blocks.

Rows are dealt into blocks of a bounded size, each with a number in the column ``at``.
Queries are copied to the blocks that they have to meet. Both then travel to the same
place, the rows of a block ahead of its queries, so a task holds one block at a time
and reads the queries as a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def _pairs(batches: Iterator[pa.RecordBatch], prepare: Callable[[pa.Table], Any]) -> Iterator[tuple[Any, pa.RecordBatch]]:
    """Each prepared block of rows with each batch of queries that meets it."""
    at, held, block = None, [], None
    for batch in batches:
        place = batch["at"].to_numpy()
        query = batch["query"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((place[1:] != place[:-1]) | (query[1:] != query[:-1])) + 1
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
            if first == last:
                continue
            part = batch.slice(first, last - first)
            if place[first] != at:
                at, held, block = place[first], [], None
            if not query[first]:
                held.append(part)
            elif held:
                if block is None:
                    block = prepare(pa.Table.from_batches(held))
                yield block, part


def meet(rows: DataFrame, queries: DataFrame, prepare: Callable[[pa.Table], Any],
         answer: Callable[[Any, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``answer(prepare(block), queries)`` for each block of ``rows`` and the ``queries`` with the same ``at``.

    Both tables have the same columns.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in _pairs(batches, prepare):
            yield answer(block, part)

    both = rows.withColumn("query", F.lit(False)).unionByName(queries.withColumn("query", F.lit(True)))
    return both.repartition("at").sortWithinPartitions("at", "query").mapInArrow(work, schema)

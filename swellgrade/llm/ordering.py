"""Work on documents in ascending order of their id, without one global sort task.

The id range is cut into blocks of about equal row counts. Blocks are ordered,
so a task that holds one sorted block can do order-dependent work, and only
the few block boundaries need care across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1000
MOST_BLOCKS = 20_000


def block_starts(docs: DataFrame, id_col: str, rows_per_block: int = ROWS_PER_BLOCK) -> list[int]:
    """The smallest id of every block, ascending; one aggregation over the ids.

    The list has at most `MOST_BLOCKS` entries at any input size; beyond
    that, blocks grow instead. Empty for a table without ids.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    rows = ids.count()
    blocks = min(MOST_BLOCKS, max(1, -(-rows // rows_per_block)))
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    low, cuts = ids.agg(F.min("id"), F.percentile_approx("id", shares, 20 * blocks)).first()
    if low is None:
        return []
    return sorted({low, *(cuts if blocks > 1 else [])})


def block_of(ids: Column, starts: list[int]) -> Column:
    """Number of the block that holds an id; rows without an id are in block 0."""
    edges = np.array(starts[1:], dtype="int64")

    @F.pandas_udf("int")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            known = batch.notna().to_numpy()
            at = np.zeros(len(batch), dtype="int32")
            at[known] = np.searchsorted(edges, batch[known].to_numpy("int64"), side="right")
            yield pd.Series(at)

    return find(ids.cast("long"))

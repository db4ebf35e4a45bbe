"""What the corpus operators share: stored intermediate tables, and the words of Arrow batches.

A word is a run of characters other than the ASCII white space (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kpiloom.sources.storage import new_run_dir

#: Bytes of text that a task works on at once. It bounds memory, not what is read.
SLICE_BYTES = 1 << 20


#: Rows that Spark sends to a Python worker at once.
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written as Parquet in the shared job folder and read back, which cuts its lineage.

    ``batch_rows`` is how many rows Python workers get at once while it is written, where the session's number would take too much memory.
    """
    conf, path = df.sparkSession.conf, new_run_dir(df.sparkSession, name)
    usual = conf.get(ARROW_ROWS)
    try:
        if batch_rows:
            conf.set(ARROW_ROWS, batch_rows)
        df.write.parquet(path)
    finally:
        if batch_rows:
            conf.set(ARROW_ROWS, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts hold about ``most`` bytes; a longer text is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    """The words of several texts: text ``i`` has ``ids[starts[i]:starts[i + 1]]``, places in ``distinct``."""

    starts: np.ndarray
    ids: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def words_of(texts: pa.Array) -> Words:
    """Splits texts into words; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    coded = flat.filter(full).dictionary_encode()
    return Words(before[ends].astype(np.int64), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each span between neighbouring ``starts``; empty spans sum to 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def packed_codes(*parts: np.ndarray) -> np.ndarray:
    """One int64 for each combination of the non-negative ``parts``; equal codes mean equal combinations."""
    code = parts[0].astype(np.int64)
    for part in parts[1:]:
        width = int(part.max(initial=0)) + 1
        if (int(code.max(initial=0)) + 1) * width >= 1 << 63:
            code = np.unique(code, return_inverse=True)[1].astype(np.int64)
        code = code * width + part
    return code


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of each unsigned 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))

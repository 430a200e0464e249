"""A compact filter of ids: says surely which rows can't be among them, before those rows are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.llm.text import mixed

SLOTS = 1 << 26


class IdFilter:
    """A bitmap of 8 MB, whatever the number of ids: all of them pass, and so do a few others."""

    def __init__(self, ids: DataFrame):
        """``ids`` has one long column without nulls. At most ``SLOTS`` / 64 rows reach the driver."""
        marks = ids.toDF("id").mapInArrow(_marks, "word int, bit long")
        found = marks.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.bits = np.zeros(SLOTS // 64, np.uint64)
        self.bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        """Whether each id may be in the set."""
        slots = _slots(ids)
        return (self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _slots(ids: np.ndarray) -> np.ndarray:
    return mixed(ids.view(np.uint64)) % np.uint64(SLOTS)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = _slots(np.ascontiguousarray(batch["id"].to_numpy(zero_copy_only=False)))
        bits = np.left_shift(np.uint64(1), slots & np.uint64(63)).view(np.int64)
        yield pa.RecordBatch.from_pydict({"word": (slots >> np.uint64(6)).astype(np.int32), "bit": bits})

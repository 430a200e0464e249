"""Packs tokenized documents into sequences of a fixed length, planned on counts.

Best fit places the longest pieces first, each in the sequence with the least room
that still holds it. Pieces of one length are alike, so the plan only needs how many
there are of each length; it assigns ranges of ranks to ranges of sequences. Every
piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobility.llm.storage import saved
from mobility.llm.tokens import encoder


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids) of the tokenized ``text``, each at most ``capacity`` ids long.

    ``end_id`` follows every document. Only longer documents are cut, into full pieces after
    a first one that may be shorter. A null text is empty. Repeated rows give repeated pieces.
    ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4")
        names = ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            rows, held = [], 0
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.concatenate((encode(text.as_py()), end))
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(key, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += len(ids)
                if held > 1_000_000:
                    yield _batch(rows, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best fit, longest first: rows (length, first rank, pieces, first sequence, offset).

    The pieces of that length with ranks from the first rank on lie in successive sequences.
    """
    rooms: dict[int, list[tuple[int, int]]] = {}  # free ids: ranges (first sequence, sequences)
    out, opened = [], 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        left, rank = counts[length], 0
        for room in [*sorted(r for r in rooms if r >= length), capacity]:
            held = rooms.pop(room, []) if room < capacity else []
            each = room // length
            while left and (held or room == capacity):
                if room == capacity:
                    first, n = opened, -(-left // each)
                    opened += n
                else:
                    first, n = held.pop()
                used = min(n, left // each)
                for layers, size, at in ((each, used, first), (left - used * each if used < n else 0, 1, first + used)):
                    if not (layers and size):
                        continue
                    for i in range(layers):
                        out.append((length, rank, size, at, capacity - room + i * length))
                        rank += size
                    left -= layers * size
                    if room > layers * length:
                        rooms.setdefault(room - layers * length, []).append((at, size))
                    first, n = at + size, n - size
                if n:
                    held.append((first, n))
            if held:
                rooms.setdefault(room, []).extend(held)
            if not left:
                break
    return np.array(out, np.int64).reshape(-1, 5)


def pack_best_fit(pieces: DataFrame, capacity: int = 2048, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with sequence_id and offset, packed by their ``length`` column into as few sequences as best fit needs.

    All other columns are carried along; columns named sequence_id or offset are replaced.
    ``keys`` fix the order among pieces of one length. Lengths that are null, below 1 or
    above ``capacity`` can't be placed and get nulls.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = saved(pieces.drop("sequence_id", "offset").withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts))), "pieces")
    pieces = pieces.withColumn("_length", F.coalesce(F.col("length").cast("long"), F.lit(0)))
    counts = pieces.groupBy("_length", "_part").agg(F.count("*").alias("_n"))
    lengths = counts.where(F.col("_length").between(1, capacity)).groupBy("_length").agg(F.sum("_n")).collect()
    slots = plan({length: n for length, n in lengths}, capacity)
    # One sorted key for (length, rank): ranks are below the number of pieces.
    wide = max((n for _, n in lengths), default=0) + 1
    order = np.lexsort((slots[:, 1], slots[:, 0]))
    slots = slots[order]
    first = slots[:, 0] * wide + slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        fits = length.between(1, capacity).to_numpy()
        key = np.where(fits, length.fillna(0) * wide + rank, 0).astype(np.int64)
        row = slots[np.maximum(np.searchsorted(first, key, side="right") - 1, 0)] if len(slots) else np.zeros((len(key), 5), np.int64)
        places = pd.DataFrame({"sequence_id": row[:, 3] + rank.to_numpy() - row[:, 1], "offset": row[:, 4]}, dtype="Int64")
        return places.where(pd.Series(fits))

    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # The join has the keys of the window, so that the pieces are shuffled once for both.
    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("_length", "_part").orderBy(*keys)) - 1)
    ranked = ranked.join(starts, ["_length", "_part"]).withColumn("_place", place(F.col("length").cast("long"), F.col("_rank") + F.col("_before")))
    return ranked.select(*[c for c in pieces.columns if c not in ("_length", "_part")], "_place.*")

"""Finds documents whose sets of word n-grams overlap almost wholly, by a grouped prefix join.

All n-grams have one global order, frequent ones last. Two sets that are alike enough
must share one of the first few n-grams of that order, their prefixes. Documents
with the same set are one class; classes with the same size and prefix are one group.
Groups are joined on prefix n-grams and filtered by size and position, and only then
expanded into classes, whose whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility.llm.components import connect_buckets
from mobility.llm.filters import IdFilter
from mobility.llm.storage import saved
from mobility.llm.text import WHITE_SPACE, mixed, shingles, slices, words

#: At most so many n-grams are put last in the order. Any choice gives the same links.
FREQUENT = 1_000_000
FREQUENT_AT_LEAST = 50
#: 64-bit parts of a set's parity map. Two maps differ in no more bits than their sets do in n-grams.
MAPS = tuple(f"map{i}" for i in range(8))


def jaccard_components(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document of (doc_id, text).

    Two documents link when 100 * |A & B| >= ``percent`` * |A | B| for their sets of ``n``-word
    shingles; a text of fewer words has its whole sequence as one shingle. component_id is the
    smallest doc_id that links reach. Words are cut at ASCII white space, in lower-case ASCII.

    Documents without words, null or empty, have no shingles and link with nothing. Rows without
    a doc_id are left out; repeated rows return as often as they occur. Other columns are ignored.
    """
    docs = documents.where("doc_id is not null").select("doc_id", "text")
    frequent = _frequent(docs, n, percent)
    sets = saved(docs.mapInArrow(_summaries(n, percent, frequent), "doc_id long, size int, set1 long, set2 long, prefix array<long>, " + ", ".join(f"{m} long" for m in MAPS)), "shingle-sets")
    same = ["size", "set1", "set2"]
    classes = sets.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    reps = sets.join(classes.select("id"), sets["doc_id"] == F.col("id"), "left_semi").dropDuplicates(["doc_id"])
    reps = reps.select(F.col("doc_id").alias("id"), "size", F.xxhash64("size", "prefix").alias("alike"), "prefix")
    groups = saved(reps.groupBy("alike").agg(F.min("id").alias("grp"), F.count("*").alias("n_members")), "prefix-groups")
    maps = sets.select(F.col("doc_id").alias("id"), *MAPS).dropDuplicates(["id"])
    members = saved(reps.select("id", "alike", "size").join(groups, "alike").join(maps, "id").select("grp", "id", "size", *MAPS), "group-members")
    heads = reps.join(groups.select(F.col("grp").alias("id"), "n_members"), "id")
    index = heads.select(F.col("id").alias("grp"), "n_members", "size", F.posexplode("prefix").alias("pos", "bucket"))
    shared = index.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    index = saved(index.join(shared, "bucket", "left_semi").join(maps.withColumnRenamed("id", "grp"), "grp"), "prefix-index")

    def near(x: str, y: str) -> Column:
        """By sizes and parity maps of two sets."""
        differ = " + ".join(f"bit_count({x}.{m} ^ {y}.{m})" for m in MAPS)
        return F.expr(f"{100 + percent}L * ({differ}) <= {100 - percent}L * ({x}.size + {y}.size)")

    def may_link(x: str, y: str) -> Column:
        """By sizes, by how many n-grams can still be common from the shared one on, and, for groups of one set, by parity maps."""
        fits = F.expr(
            f"100L * least({x}.size, {y}.size) >= {percent}L * greatest({x}.size, {y}.size)"
            f" and {100 + percent}L * least({x}.size - {x}.pos, {y}.size - {y}.pos) >= {percent}L * ({x}.size + {y}.size)"
        )
        return fits & (F.expr(f"{x}.n_members > 1 or {y}.n_members > 1") | near(x, y))

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs, "shingle-pairs")
        wanted = IdFilter(pairs.select(F.explode(F.array("a", "b"))).distinct())
        # Not saved: both joins read the shuffled sets of this one step.
        full = docs.mapInArrow(_full_sets(n, wanted), "id long, shingles array<long>").dropDuplicates(["id"])
        both = pairs.join(full.toDF("a", "sa"), "a").join(full.toDF("b", "sb"), "b")
        common = both.select("a", "b", (F.size("sa") + F.size("sb")).alias("total"), F.size(F.array_intersect("sa", "sb")).alias("common"))
        return common.where(f"100L * common >= {percent}L * (total - common)").select("a", "b")

    linked = connect_buckets(index, members, confirm, may_link, near)
    classes = classes.join(linked, F.col("id") == F.col("node"), "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    out = sets.select("doc_id", *same).join(classes, same, "left")
    return out.select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_component(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that link, directly or not, to one with a smaller doc_id. Rows without a doc_id stay."""
    found = jaccard_components(documents, n, percent)
    copies = found.where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def _prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def _distinct(batch: pa.RecordBatch, n: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, in ascending order."""
    found = shingles(words(batch["text"], WHITE_SPACE), n)
    for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist()):
        yield np.unique(found.hashes[a:b])


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in rows]))).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _frequent(docs: DataFrame, n: int, percent: int) -> np.ndarray:
    """The n-grams that most documents have among their lowest hashes, ascending.

    Counted over three prefixes' length, so that those that move up when frequent ones leave are known too.
    """

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            rows = [x[: 3 * _prefix_length(len(x), percent)] for x in _distinct(batch, n)]
            yield pa.RecordBatch.from_arrays([_lists(rows).values], names=["gram"])

    counts = saved(docs.mapInArrow(lowest, "gram long").groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "gram-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # No more than FREQUENT n-grams can each have this share of the total.
    found = counts.where(F.col("n") >= max(FREQUENT_AT_LEAST, total // FREQUENT + 1)).select("gram").toArrow()
    return np.sort(found["gram"].to_numpy().view(np.uint64))


def _summaries(n: int, percent: int, frequent: np.ndarray):
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            sizes, first, second, prefixes, maps = [], [], [], [], []
            for grams in _distinct(batch, n):
                at = np.minimum(np.searchsorted(frequent, grams), max(len(frequent) - 1, 0))
                often = frequent[at] == grams if len(frequent) else np.zeros(len(grams), bool)
                sizes.append(len(grams))
                odd = np.bincount((grams >> np.uint64(32)).astype(np.int64) % (64 * len(MAPS)), minlength=64 * len(MAPS)) & 1
                maps.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                first.append(np.add.reduce(mixed(grams)))
                second.append(np.add.reduce(mixed(grams ^ np.uint64(0x5555555555555555))))
                prefixes.append(np.concatenate((grams[~often], grams[often]))[: _prefix_length(len(grams), percent) if len(grams) else 0])
            sums = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int32()), *sums, _lists(prefixes), *map(pa.array, np.stack(maps, axis=1))], names=["doc_id", "size", "set1", "set2", "prefix", *MAPS])

    return summed


def _full_sets(n: int, wanted: IdFilter):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted(np.ascontiguousarray(batch["doc_id"].to_numpy()))))
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(list(_distinct(part, n)))], names=["id", "shingles"])

    return sets

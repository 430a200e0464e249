"""Links vectors of one label whose cosine reaches a threshold, by randomly rotated binary codes.

A vector's code holds the signs of its coordinates after a random rotation, and its factor
the inner product of vector and code. Code, factor and the other vector give an unbiased
estimate of their cosine with a known confidence bound; only pairs that the bound
can't rule out are computed exactly, in double precision.

Codes are compared within buckets of random hyperplane signs. There are as many tables
of buckets as a chosen recall needs, and one bucket, which holds all, while the largest label
is small. Large buckets are compared block by block, and a block pair returns counts and a
spanning forest of its links, not the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.llm.components import connected_components
from mobility.llm.storage import saved

BLOCK = 2048
SEED = 20_240_607
CONFIDENCE = 5.0
CODED = "id long, label string, copies long, vector array<double>, code binary, factor double, keys array<int>"


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every worker."""
    square, signs = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return square * np.sign(np.diag(signs))


def tables_for(largest: int, threshold: float, recall: float) -> tuple[int, int]:
    """(sign bits per bucket, tables) so that a bucket of the largest label is about one block and ``recall`` of all links meet."""
    bits = max(0, math.ceil(math.log2(max(largest, 1) / (4 * BLOCK))))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if not bits else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def link_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each vector of (vec_id, embedding, label).

    Vectors link when their labels and lengths are equal and their cosine is at least ``threshold``,
    between 0 and 1. n_links counts the other vectors linked directly, component_id is the smallest
    vec_id that links reach, and kept tells whether that is the vector itself.

    A vector links with nothing if it or its label is null, if it is empty or zero, or if it has
    null or non-finite components. Rows without a vec_id are left out; a repeated row counts as
    another copy. Other columns are ignored.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    usable = F.expr("label is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    rows = rows.withColumns({"h1": F.xxhash64("embedding"), "h2": F.xxhash64(F.lit(1), "embedding"), "usable": F.coalesce(usable, F.lit(False))})
    same = ["label", "h1", "h2"]
    classes = saved(rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = tables_for(largest, threshold, recall)
    reps = rows.select("vec_id", "embedding").dropDuplicates(["vec_id"]).join(classes, F.col("vec_id") == F.col("id"))
    coded = saved(reps.select("id", "label", "copies", F.col("embedding").cast("array<double>").alias("vector")).mapInArrow(_coder(bits, tables), CODED), "vector-codes")

    cell = ["label", "size", "table", "key"]
    index = coded.withColumn("size", F.size("vector")).select("*", F.posexplode("keys").alias("table", "key"))
    blocks = index.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    index = index.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    index = index.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    index = index.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = saved(index.groupBy(*cell, "low", "high").applyInArrow(_comparer(threshold), "a long, b long, links long"), "vector-links")

    components = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    classes = classes.join(components, F.col("id") == F.col("node"), "left").join(counts, F.col("id") == F.col("a"), "left")
    classes = classes.select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"), F.lit(True).alias("usable"))
    out = rows.drop("embedding").join(classes, [*same, "usable"], "left").withColumn("component_id", F.coalesce("component", "vec_id"))
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _coder(bits: int, tables: int):
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                units = _units(_matrix(part["vector"]))
                planes = np.random.default_rng([SEED, size]).standard_normal((size, bits * tables))
                signs = (units @ planes > 0).reshape(len(units), tables, bits)
                keys = (signs << np.arange(bits)).sum(axis=2).astype(np.int32)
                turned = units @ rotation(size)
                code = np.packbits(turned > 0, axis=1)
                factor = np.abs(turned).sum(axis=1) / math.sqrt(size)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([x.tobytes() for x in code], pa.binary()), pa.array(factor), pa.array(list(keys), pa.list_(pa.int32()))],
                    names=[*part.schema.names, "code", "factor", "keys"],
                )

    return coded


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that squares of very large or small components stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def candidates(code: np.ndarray, factor: np.ndarray, units: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (coded vector, whole vector) whose estimated cosine doesn't rule out ``threshold`` at ``CONFIDENCE`` standard errors."""
    size = units.shape[1]
    signs = np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (units @ rotation(size)).astype(np.float32)
    estimate = (signs / (factor[:, None] * math.sqrt(size)).astype(np.float32)) @ turned.T
    spread = np.sqrt(np.maximum(1 - factor**2, 0)) / factor * math.sqrt(1 - threshold**2)
    bound = spread * min(1.0, CONFIDENCE / math.sqrt(max(size - 1, 1)))
    return np.nonzero(estimate >= (threshold - bound - 1e-5)[:, None].astype(np.float32))


def _comparer(threshold: float):
    def compared(key: tuple, table: pa.Table) -> pa.Table:
        _, _, number, _, low, high = (x.as_py() for x in key)
        table = table.combine_chunks()
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        units, keys = _units(_matrix(table["vector"].combine_chunks())), _matrix(table["keys"].combine_chunks())
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(left) or not len(right):
            return _links([], [], [])
        code = np.stack([np.frombuffer(x.as_py(), np.uint8) for x in table["code"].take(pa.array(left))])
        x, y = candidates(code, table["factor"].to_numpy()[left], units[right], threshold)
        x, y = left[x], right[y]
        if low == high:
            x, y = x[x < y], y[x < y]
        exact = np.concatenate([np.einsum("ij,ij->i", units[x[i : i + 65536]], units[y[i : i + 65536]]) for i in range(0, len(x), 65536)] or [np.zeros(0)])
        x, y = x[exact >= threshold], y[exact >= threshold]
        # A pair that met in an earlier table is counted there.
        new = ~(keys[x, :number] == keys[y, :number]).any(axis=1)
        x, y = x[new], y[new]
        links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
        top = _forest(x, y, len(ids))
        linked, joined = np.flatnonzero(links), np.flatnonzero(top != np.arange(len(ids)))
        none = [None] * len(linked)
        return _links([*ids[linked], *ids[joined]], [*none, *ids[top[joined]]], [*links[linked].astype(np.int64), *[0] * len(joined)])

    return compared


def _links(a: list, b: list, links: list) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(links, pa.int64())})


def _forest(x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows, the first row that pairs (x, y) connect it with."""
    top = np.arange(size)
    while True:
        low = np.minimum(top[x], top[y])
        new = top.copy()
        np.minimum.at(new, top[x], low)
        np.minimum.at(new, top[y], low)
        new = new[new]
        if (new == top).all():
            return top
        top = new

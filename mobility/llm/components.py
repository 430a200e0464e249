"""Connected groups of rows, found with joins and grouped sums only.

``connected_components`` labels every linked node with the smallest node that it
reaches. ``connect_buckets`` finds the links themselves for rows that share
buckets, without pairing up everything in a large bucket: a large bucket's rows are
first compared with a few pivots; what that connects needs no further comparison,
and only rows of different components are compared after that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility.llm.storage import saved

LOCAL_EDGES = 250_000
PIVOTS = 3
#: Buckets of at most so many rows are compared pair by pair.
SMALL = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): component is the smallest node that it reaches.

    Repeats two steps until all components are stars: union-find within each batch of edges,
    then every node and its neighbours are linked to the smallest of them. Rows
    with a null end and loops link nothing.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        stars = edges.mapInArrow(_local_stars, "a long, b long").distinct()
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = saved(_to_smallest(both).where("a > b").distinct(), "components")
        if _all_stars(edges):
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up * down > 0").isEmpty()


def _to_smallest(both: DataFrame) -> DataFrame:
    """Each node's neighbours, and itself, linked to the smallest of them."""
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= LOCAL_EDGES:
            yield _stars(held)
            held, size = [], 0
    if held:
        yield _stars(held)


def _stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    above: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := above.get(top, top)) != top:
            top = up
        while x != top:
            above[x], x = top, above[x]
        return top

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                above[max(a, b)] = min(a, b)
    nodes = list(above)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], names=["a", "b"])


def connect_buckets(
    index: DataFrame,
    members: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    may_link: Callable[[str, str], Column] = lambda a, b: F.lit(True),
    members_may_link: Callable[[str, str], Column] = lambda a, b: F.lit(True),
    small: int = SMALL,
) -> DataFrame:
    """Components (node, component) of all pairs of members that share a bucket and that ``confirm`` keeps.

    ``index`` has (bucket, grp, n_members) and any columns that ``may_link`` compares between the two
    sides of a pair, which it gets as aliases. ``members`` has (grp, id) and any
    columns that ``members_may_link`` compares; grp is the smallest id of its group. ``confirm`` takes distinct pairs (a, b) of ids and returns those that link.

    Buckets of at most ``small`` groups are compared pair by pair at once. The result is that of
    comparing all pairs: a pair is left out only when both of its members are already connected.
    """
    pivots = [F.min_by("grp", F.xxhash64("grp", F.lit(k))) for k in range(PIVOTS)]
    buckets = index.groupBy("bucket").agg(F.count("*").alias("n"), F.max("n_members").alias("most"), *[p.alias(f"p{k}") for k, p in enumerate(pivots)])
    index = index.join(buckets.where("n > 1"), "bucket")
    is_pivot = " or ".join(f"grp = p{k}" for k in range(PIVOTS))
    near = members.where("id != grp").select(F.col("grp").alias("a"), F.col("id").alias("b"))
    pairs = (
        index.where(f"n <= {small} or {is_pivot}").alias("x")
        .join(index.alias("y"), F.expr(f"x.bucket = y.bucket and x.grp != y.grp and (x.n > {small} or x.grp < y.grp)"))
        .where(may_link("x", "y"))
        .select(F.least("x.grp", "y.grp").alias("a"), F.greatest("x.grp", "y.grp").alias("b"))
    )
    first = saved(confirm(pairs.unionByName(near).distinct()), "links")
    labels = connected_components(first)

    # What is left to compare: large buckets, and members other than the first of their group.
    rest = saved(index.where(f"n > {small} or most > 1").drop("n", "most", *[f"p{k}" for k in range(PIVOTS)]), "large-buckets")
    asked = rest.select("grp").unionByName(near.select(F.col("a").alias("grp"))).distinct()
    named = members.join(asked, "grp", "left_semi").join(labels, F.col("id") == F.col("node"), "left")
    named = saved(named.select(*members.columns, F.coalesce("component", "id").alias("component")), "members")
    state = named.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = F.expr("x.component != y.component") & members_may_link("x", "y")
    across = _unconnected(rest.join(state, "grp"), may_link).alias("p").join(named.alias("x"), F.expr("p.a = x.grp"))
    across = across.join(named.alias("y"), F.expr("p.b = y.grp") & apart)
    split = named.join(state.where("low != high").select("grp"), "grp", "left_semi")
    within = split.alias("x").join(split.alias("y"), F.expr("x.grp = y.grp and x.id < y.id") & apart)
    ordered = F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
    pairs = across.select(*ordered).unionByName(within.select(*ordered))
    return connected_components(first.unionByName(saved(confirm(pairs.distinct()), "links")))


def _unconnected(index: DataFrame, may_link: Callable[[str, str], Column]) -> DataFrame:
    """Distinct pairs (a, b) of groups that share a bucket and aren't wholly in one component."""
    counts = index.groupBy("bucket", "low", "high").agg(F.count("*").alias("n"))
    largest = counts.groupBy("bucket").agg(
        F.min("low").alias("lowest"), F.max("high").alias("highest"), F.max_by("low", F.when(F.col("low") == F.col("high"), F.col("n"))).alias("main")
    )
    mixed = index.join(largest.where("lowest != highest").drop("lowest", "highest"), "bucket")
    mixed = mixed.withColumn("in_main", F.expr("low = high and low <=> main"))
    pairs = mixed.where("not in_main").alias("x").join(
        mixed.alias("y"), F.expr("x.bucket = y.bucket and (y.in_main or x.grp < y.grp) and not (x.low = x.high and y.low = y.high and x.low = y.low)")
    )
    return pairs.where(may_link("x", "y")).select(F.col("x.grp").alias("a"), F.col("y.grp").alias("b")).distinct()

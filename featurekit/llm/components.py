"""Connected components and exact linking inside candidate buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.llm.storage import store
from featurekit.operators.joins import checked_broadcast

#: Buckets with more members are divided further before their members are compared.
CROWDED = 16


def _edge_checksum(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Distributed union-find over ``edges`` (src, dst).

    Returns (id, component) for every node that has an edge to another node;
    ``component`` is the smallest id of its component.  Each round hangs every
    node's larger neighbours, then its smaller ones, under the smallest
    neighbour; the graph shrinks to one star per component in a number of
    rounds that grows with the logarithm of its size.  Only edges move, each
    round is stored, and a node with very many neighbours is handled by
    aggregates that combine before the shuffle.
    """
    links = store(
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent")
        )
        .distinct(),
        "component-links",
    )
    before = _edge_checksum(links)
    while before[0]:
        both = links.select("child", "parent").union(links.select("parent", "child"))
        smallest = both.groupBy("child").agg(F.min("parent").alias("low"))
        larger = (
            links.select(F.col("parent").alias("child"), F.col("child").alias("node"))
            .join(smallest, "child")
            .select(
                F.col("node").alias("child"), F.least("low", "child").alias("parent")
            )
            .distinct()
        )
        lowest = larger.groupBy("child").agg(F.min("parent").alias("low"))
        smaller = larger.join(lowest, "child").select(
            F.explode(
                F.array(
                    F.struct(F.col("child").alias("child"), F.col("low").alias("parent")),
                    F.struct(F.col("parent").alias("child"), F.col("low").alias("parent")),
                )
            ).alias("e")
        )
        links = store(
            smaller.select("e.child", "e.parent")
            .filter(F.col("child") != F.col("parent"))
            .distinct(),
            "component-links",
        )
        after = _edge_checksum(links)
        if after == before:
            break
        before = after
    return links.select(F.col("child").alias("id"), F.col("parent").alias("component"))


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (bucket, id) whose bucket has several ids, stored."""
    counts = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    shared = store(counts.filter("n > 1").select("bucket"), "shared-buckets")
    return store(members.join(checked_broadcast(shared), "bucket"), "bucket-members")


def similar_pairs(pairs: DataFrame, values: DataFrame, similar: Callable[[Column, Column], Column]) -> DataFrame:
    """The distinct ``pairs`` (src, dst) with similar values, smaller id first."""
    return (
        pairs.filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
        .join(values.toDF("src", "a"), "src")
        .join(values.toDF("dst", "b"), "dst")
        .filter(similar(F.col("a"), F.col("b")))
        .select("src", "dst")
    )


def pairs_with_ends(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's smallest and largest id."""
    ends = members.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    return members.join(ends, "bucket").select(
        F.col("id").alias("src"), F.explode(F.array("lo", "hi")).alias("dst")
    )


def mixed_buckets(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of buckets with several components, stored, with their component,
    the bucket's most frequent one (``main``) and its number of members."""
    placed = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (
        counts.groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("n", "component")).alias("main"),
            F.count("n").alias("k"),
            F.sum("n").alias("members"),
        )
        .filter("k > 1")
        .drop("k")
    )
    return store(placed.join(mixed, "bucket"), "mixed-buckets")


def link_buckets(
    members: DataFrame,
    values: DataFrame,
    similar: Callable[[Column, Column], Column],
    finer: Callable[[DataFrame], DataFrame] | None = None,
    may_link: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Components of ids that share a bucket and have similar values.

    ``members`` holds the rows of ``shared_buckets``, ``values`` the (id,
    value) of its ids, and ``similar`` is the exact check of two values.

    A bucket isn't expanded into all its pairs.  First every member is compared
    with its bucket's smallest and largest id.  A link can then only be missing
    between members of one bucket that are in different components, so the
    members outside its most frequent component are compared with those of
    other components, and only true links leave that join.  No similar pair of
    a bucket is left out.

    ``finer`` deals the values of crowded buckets to smaller ones: rows (bucket,
    id, place).  Similar values must share a bucket in which ``may_link`` holds
    for their places; other pairs are skipped.  Without it, the comparisons in a
    crowded bucket grow with the square of its members.
    """
    links = store(similar_pairs(pairs_with_ends(members), values, similar), "bucket-links")
    found = connected_components(links)
    mixed = mixed_buckets(members, found)
    if finer is not None:
        crowded = mixed.filter(F.col("members") > CROWDED).select("id").distinct()
        small = shared_buckets(finer(values.join(crowded, "id", "left_semi")))
        apart = mixed_buckets(small, found).select("bucket", "id", "place")
        more = store(similar_pairs(pairs_with_ends(apart), values, similar), "bucket-links")
        links = links.union(more)
        found = connected_components(links)
        rest = mixed_buckets(apart, found)
        one, other = (
            rest.select("bucket", "main", *[F.col(c).alias(n) for c, n in zip(("id", "component", "place"), names)])
            for names in (("src", "own", "here"), ("dst", "component", "there"))
        )
        pairs = (
            one.filter("own <> main")
            .join(other.drop("main"), "bucket")
            .filter("own <> component and (component = main or src < dst)")
            .filter(may_link(F.col("here"), F.col("there")))
        )
        links = links.union(store(similar_pairs(pairs, values, similar), "bucket-links"))
        mixed = mixed.filter(F.col("members") <= CROWDED)
    outside = mixed.filter("component <> main").join(values.toDF("id", "a"), "id").select(
        "bucket", F.col("id").alias("src"), F.col("component").alias("own"), "a"
    )
    others = mixed.join(values.toDF("id", "b"), "id").select(
        F.col("bucket").alias("other_bucket"), F.col("id").alias("dst"), "component", "main", "b"
    )
    across = outside.join(
        others,
        (F.col("bucket") == F.col("other_bucket"))
        & (F.col("own") != F.col("component"))
        & ((F.col("component") == F.col("main")) | (F.col("src") < F.col("dst")))
        & similar(F.col("a"), F.col("b")),
    )
    more = store(across.select("src", "dst").distinct(), "bucket-links")
    return connected_components(links.union(more))

"""Connected components of links between rows, and links within groups of candidates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (a, b).

    A distributed union-find: in each round every id points to the neighbour that
    comes first in a random order, itself included, and links are redrawn between
    the ids pointed to. Each round removes a constant share of the ids on average,
    so long chains and large stars both end after a few rounds. Only sums and joins
    on ids are used; no group is gathered.
    """
    order = F.xxhash64
    links = saved(links.select("a", "b").where("a != b").distinct(), "links")
    roots = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("root", F.col("id"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min_by("b", F.struct(order("b"), "b")).alias("b"))
        ahead = F.struct(order("b"), F.col("b")) < F.struct(order("a"), F.col("a"))
        to = saved(first.select("a", F.when(ahead, F.col("b")).otherwise(F.col("a")).alias("to")), "links")
        roots = saved(
            roots.join(to, roots.root == to.a, "left").select("id", F.coalesce("to", "root").alias("root")), "links"
        )
        begin = links.join(to, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
        drawn = begin.join(to, "a").select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
        links = saved(drawn.where("a != b").distinct(), "links")
    smallest = saved(roots.groupBy("root").agg(F.min("id").alias("component")), "links")
    return saved(roots.join(smallest, "root").select("id", "component"), "links")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int, items_of: Callable[[Column], Column]) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar by ``percent`` / 100 or more."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("items").alias(f"{side}_set")), side)

    # Written as a column and filtered afterwards: a filter here would be moved below and make the sets again for each use.
    made = pairs.select("a", "b", items_of(F.col("a_set")).alias("a_items"), items_of(F.col("b_set")).alias("b_items"))
    sizes = made.select("a", "b", F.size("a_items").alias("a_size"), F.size("b_items").alias("b_size"), F.size(F.array_except("a_items", "b_items")).alias("own"))
    both = (F.col("a_size") - F.col("own")).cast("bigint")
    alike = 100 * both >= percent * (F.col("b_size") + F.col("own"))
    return saved(sizes.select("a", "b", alike.alias("alike")), "buckets").where("alike").select("a", "b")


def _pairs_by_rare_items(rows: DataFrame, sets: DataFrame, percent: int, items_of: Callable[[Column], Column]) -> DataFrame:
    """Every pair (a, b) of different parts in ``rows`` (id, part) that can reach the similarity.

    With the items of all sets in one order, rarest first, two similar sets must meet
    early in both: from their first common item on, each needs as many items as the
    overlap asks for. Rows that share a long text but differ in enough items of their
    own never meet, however many they are.
    """
    whole = sets.join(rows, "id").select("id", "part", items_of(F.col("items")).alias("items"))
    items = whole.select("id", "part", F.size("items").alias("size"), F.explode("items").alias("item"))
    common = saved(items.groupBy("item").agg(F.count("*").alias("uses")).where("uses > 1"), "buckets")
    # How many shared items a set has from this one on.
    rest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("uses"), F.desc("item")))
    places = items.join(common, "item").select("id", "part", "size", "item", rest.alias("left"))
    places = saved(places.where(f"100 * left >= {percent} * size"), "buckets")
    left, right = (places.select("item", *(F.col(c).alias(f"{n}_{c}") for c in ("id", "part", "size", "left"))) for n in "ab")
    enough = f"{100 + percent} * least(a_left, b_left) >= {percent} * (a_size + b_size)"
    met = left.join(right, "item").where("a_id < b_id AND a_part != b_part").where(enough)
    return met.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()


def linked_components(
    members: DataFrame, sets: DataFrame, percent: int, items_of: Callable[[Column], Column] = lambda items: items, direct: int = 0
) -> DataFrame:
    """Components of the links among ids that share a ``bucket``.

    ``members`` has distinct rows (bucket, id, size), where ``size`` is that of the
    id's set, or 1 for all where that is not known yet, and ``sets`` the whole sets
    (id, items); ``items_of`` makes the array of a set from ``items`` where that is a
    shorter form, such as a text. Ids are linked when their sets are similar by ``percent`` / 100 or more. First each id is compared with the hub of each of its
    buckets: the member that shares buckets with the most others, such as the text
    that copies were made from. Where a bucket then still holds several components, its
    members are compared with those they share rare items with. So a large group of copies
    costs about one comparison a member and no link between separate components is missed.
    In buckets of at most ``direct`` members every pair is compared instead, which finds the same
    links at less cost where sets are large and buckets small.
    """
    common = saved(members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    shared = saved(members.join(common, "bucket"), "buckets")
    weights = saved(shared.groupBy("id").agg(F.sum("members").alias("weight")), "buckets")
    heaviest = F.struct("weight", F.bitwise_not("id"))
    hubs = shared.join(weights, "id").groupBy("bucket").agg(F.max_by("id", heaviest).alias("a"), F.max_by("size", heaviest).alias("a_size"))
    hubs = saved(hubs, "buckets")
    alike = f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)"
    stars = shared.select("bucket", F.col("id").alias("b"), F.col("size").alias("b_size")).join(hubs, "bucket")
    stars = stars.where("a != b").where(alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    stars = saved(stars, "buckets")
    links = _similar(stars, sets, percent, items_of)
    parts = connected_components(links)
    # The pair of a bucket of two was the hub's.
    placed = shared.where("members > 2").join(parts, "id", "left").select("bucket", "id", "size", "members", F.coalesce("component", "id").alias("part"))
    placed = saved(placed, "buckets")
    open_ = placed.groupBy("bucket").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most")
    placed = saved(placed.join(saved(open_.select("bucket"), "buckets"), "bucket"), "buckets")
    rest = saved(placed.where(F.col("members") > direct).select("id", "part").distinct(), "buckets")
    pairs = _pairs_by_rare_items(rest, sets, percent, items_of)
    if direct:
        few = placed.where(F.col("members") <= direct)
        left, right = (few.select("bucket", *(F.col(c).alias(f"{n}_{c}") for c in ("id", "part", "size"))) for n in "ab")
        met = left.join(right, "bucket").where("a_id < b_id AND a_part != b_part").where(alike)
        pairs = pairs.union(met.select("a_id", "b_id")).distinct()
    pairs = pairs.join(stars, ["a", "b"], "left_anti")
    return connected_components(links.union(_similar(saved(pairs, "buckets"), sets, percent, items_of)))

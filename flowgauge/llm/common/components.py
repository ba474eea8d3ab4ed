"""Connected components, first inside tasks and then across the cluster."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.scale.joins import join_lookup
from flowgauge.sources.files import ScratchTables, materialize

EDGE_SCHEMA = "member long, other long"

Pairs = tuple[np.ndarray, np.ndarray]


def build_spanning_edges(members: np.ndarray, pairs: Iterable[Pairs]) -> pa.RecordBatch:
    """At most one link per row, which together connect the same members as all pairs of rows.

    Links lead to a component's smallest member, whatever the order of the rows. A task that is run
    again therefore gives the same links, and those of two attempts can be mixed.
    """
    roots = label_row_components(len(members), pairs)
    smallest = members.copy()
    np.minimum.at(smallest, roots, members)
    others = smallest[roots]
    linked = members != others
    return pa.record_batch({"member": members[linked], "other": others[linked]})


def label_row_components(rows: int, pairs: Iterable[Pairs]) -> np.ndarray:
    """For each row of a batch, the first row that the pairs connect it with."""
    roots, waiting, count = np.arange(rows), [], 0
    for pair in pairs:
        waiting.append(pair)
        count += len(pair[0])
        if count > rows:
            roots = _union_pairs(roots, waiting)
            waiting = []
            count = 0
    return _union_pairs(roots, waiting) if waiting else roots


def connected_components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """`member, component` for every linked member, where a component is its smallest member.

    Links point downwards. In each pass, a member's lowest link skips one step ahead and its other
    links are handed down to their ends' lowest neighbours (after Liu and Tarjan, 2019). Chains
    halve, links never multiply, and no member's neighbours are ever gathered in one place. Every
    pass is a table in the shared folder, which is removed after the next one.
    """
    edges = _orient_edges(links, F.col("member"), F.col("other"), moved=F.lit(True))
    with ScratchTables() as passes:
        edges = passes.table(edges, "links")
        while not edges.where("moved").isEmpty():
            with passes.pop_all() as previous:
                lowest = edges.groupBy("member").agg(F.min("other").alias("lowest"))
                edges = passes.table(
                    _shortcut_edges(edges, previous.table(lowest, "lowest")), "links"
                )
        roots = edges.select("other", "other").distinct()
        stars = edges.select("member", "other").union(roots).toDF("member", "component")
        return scratch.table(stars, "components")


def build_clusters(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge classes of copies, given as `member, first, copies`, along links between members.

    The result has `member, component, keeper, size` for every class in a cluster of two or more;
    `keeper` is the cluster's smallest `first`, and `size` the sum of its copies.
    """
    with ScratchTables() as scratch:
        placed = scratch.table(
            classes.join(connected_components(links, scratch), "member", "left")
            .where(F.col("component").isNotNull() | (F.col("copies") > 1))
            .select(
                "member",
                F.nvl("component", "member").alias("component"),
                "first",
                "copies",
            ),
            "placed-classes",
        )
        totals = placed.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("size")
        )
        merged = join_lookup(placed.select("member", "component"), totals, "component")
        return materialize(merged, "clusters")


def _union_pairs(roots: np.ndarray, pairs: list[Pairs]) -> np.ndarray:
    left, right = (roots[np.concatenate(ends)] for ends in zip(*pairs))
    while (apart := left != right).any():
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((above := roots[roots]) != roots).any():
            roots = above
        left, right = roots[left], roots[right]
    return roots


def _shortcut_edges(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    with_next = join_lookup(edges, lowest.toDF("other", "next"), "other", "left")
    is_lowest = F.col("other") == F.col("lowest")
    return _orient_edges(
        join_lookup(with_next, lowest, "member"),
        F.when(is_lowest, F.col("member")).otherwise(F.col("lowest")),
        F.coalesce("next", "other"),
        moved=~is_lowest | F.col("next").isNotNull(),
    )


def _orient_edges(
    rows: DataFrame, one: Column, another: Column, moved: Column
) -> DataFrame:
    return (
        rows.where(one != another)
        .select(F.greatest(one, another), F.least(one, another), moved)
        .toDF("member", "other", "moved")
        .groupBy("member", "other")
        .agg(F.bool_or("moved").alias("moved"))
    )

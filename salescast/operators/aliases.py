"""Graph algorithms over the lookup table: alias resolution and grouping by connected component.

Both algorithms need a number of iterations that is logarithmic in the longest chain, and neither
collects a node's adjacency list. Each iteration is materialized in the shared folder.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.text import is_filled, trim_key
from salescast.operators.joins import lookup_join, union_all
from salescast.operators.translation import normalize_lookup, count_source_names
from salescast.sources.workspace import materialize, materialize_as_table

# Materialize as a table at this interval to reset Spark's size estimates before they grow too large.
_PASSES_PER_TABLE = 8


def resolve_aliases(lookup: DataFrame) -> DataFrame:
    """Resolve each name by repeatedly following its smallest translation, and flag cycles in ``loops``.

    Uses pointer jumping: each iteration doubles the distance that a name points along its chain.
    """
    successors = _build_edges(lookup).groupBy("name").agg(F.min("other").alias("ahead"))
    is_terminal = F.col("name") == F.col("ahead")
    initial_state = {
        "hops": (~is_terminal).cast("bigint"),
        "ended": is_terminal,
        "last_pass": F.lit(0),
    }
    chains = materialize(successors.withColumns(initial_state))
    is_resolved = F.col("ended")
    for iteration in count(1):
        materialize_fn = (
            materialize if iteration % _PASSES_PER_TABLE else materialize_as_table
        )
        updated = _jump_pointers(chains.filter(~is_resolved), chains).withColumn(
            "last_pass", F.lit(iteration)
        )
        chains = materialize_fn(union_all(chains.filter(is_resolved), updated))
        # A terminating chain has names at every distance from its end, so if an iteration resolves
        # no names, all remaining chains lead into cycles.
        if chains.filter(is_resolved & (F.col("last_pass") == iteration)).isEmpty():
            break
    return chains.select(
        F.col("name").alias("source_make"),
        F.when(is_resolved, F.col("ahead")).alias("final_make"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("loops"),
    )


def build_alias_groups(lookup: DataFrame, raw: DataFrame) -> DataFrame:
    """Return every name in either table with the name, size and raw row count of its connected component."""
    lookup_names = normalize_lookup(lookup).select(
        F.explode(F.array("source_make", trim_key("make_english"))).alias("name")
    )
    names = (
        union_all(
            count_source_names(raw).withColumnRenamed("source_make", "name"),
            lookup_names.filter(is_filled("name")),
        )
        .groupBy("name")
        .agg(F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("raw_rows"))
    )
    members = materialize(
        names.join(connected_components(_build_edges(lookup)), "name", "left").select(
            "name", "raw_rows", F.coalesce("other", "name").alias("group_name")
        )
    )
    groups = members.groupBy("group_name").agg(
        F.count("*").alias("group_size"), F.sum("raw_rows").alias("group_raw_rows")
    )
    members_with_stats = lookup_join(members, groups, ["group_name"], "left")
    return members_with_stats.select(
        "name", "group_name", "group_size", "group_raw_rows"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite (``name``, ``other``) edges so that each node points to the smallest node in its component.

    The smallest node itself has no row. The alternating large-star and small-star steps are from Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Edges always point from the larger node to the smaller.
    """
    edges = _select_edges(edges, F.greatest("name", "other"), F.least("name", "other"))
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _build_edges(lookup: DataFrame) -> DataFrame:
    edges = normalize_lookup(lookup).select(
        F.col("source_make").alias("name"), trim_key("make_english").alias("other")
    )
    return edges.filter(is_filled("name") & is_filled("other"))


def _jump_pointers(unresolved: DataFrame, chains: DataFrame) -> DataFrame:
    """Advance each unresolved name's pointer to its successor's successor."""
    successors = chains.select(
        F.col("name").alias("ahead"), F.struct("ahead", "hops", "ended").alias("onward")
    )
    return lookup_join(unresolved, successors, ["ahead"], "left").select(
        "name",
        F.coalesce("onward.ahead", "ahead").alias("ahead"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("name", "other")
    return _select_edges(
        lookup_join(edges, min_neighbours, ["other"], "left"),
        F.col("name"),
        F.coalesce("lowest", "other"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src = F.when(F.col("other") == F.col("lowest"), F.col("name")).otherwise(
        F.col("other")
    )
    return _select_edges(
        lookup_join(edges, _min_neighbours(edges), ["name"]), src, F.col("lowest")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("name").agg(F.min("other").alias("lowest"))


def _select_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    return df.select(src.alias("name"), dst.alias("other")).filter(
        F.col("name") != F.col("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("name", "other")).alias("side", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()

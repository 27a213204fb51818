"""Distributed connected components for graphs that may be far too large for a single task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    least,
    posexplode,
    when,
)

from gangway.operators.lookup import Lookup, join_lookups
from gangway.scratch import ScratchFolder

LINKS_PER_BLOCK = 500_000


def connected_components(edges_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given (``left``, ``right``) edges.

    Roots themselves get no row. Each iteration contracts bounded-size blocks of edges into stars, then uses joins for
    hooking and pointer jumping, as in Liu and Tarjan (2019), so the iteration count is logarithmic in component size.
    """
    pointers_df = scratch.keep(_to_parent_pointers(edges_df, "left", "right"))
    while True:
        num_blocks = max(1, math.ceil(pointers_df.count() / LINKS_PER_BLOCK))
        pointers_df = scratch.keep(
            pointers_df.coalesce(num_blocks).mapInArrow(
                _contract_blocks, pointers_df.schema
            )
        )
        if _is_star_forest(pointers_df):
            return pointers_df
        pointers_df = scratch.keep(_hook_and_jump(pointers_df, scratch))


def edges_from_shared_keys(df: DataFrame, node_col: str, keys: Column) -> DataFrame:
    """Connect nodes that share any non-null element of ``keys``, with an edge to the smallest node having that key."""
    node_keys_df = df.select(
        col(node_col).alias("left"), explode_outer(keys).alias("key")
    ).filter("key IS NOT NULL")
    key_stats_df = node_keys_df.groupBy("key").agg(
        F.min("left").alias("right"), count("*").alias("holders")
    )
    min_node_lookup = Lookup.build(
        key_stats_df.filter("holders > 1"), ["key"], demand="holders"
    )
    return (
        join_lookups(node_keys_df, min_node_lookup, row_key="left")
        .filter("left != right")
        .select("left", "right")
    )


def with_component_root(
    df: DataFrame, node_col: str, roots_df: DataFrame, name: str
) -> DataFrame:
    """Add the component root of ``node_col`` as column ``name``. A node missing from ``roots_df`` is its own root."""
    joined_df = df.join(
        roots_df.select(col("node").alias(node_col), col("root").alias(name)),
        node_col,
        "left",
    )
    return joined_df.withColumn(name, coalesce(name, node_col))


def _to_parent_pointers(edges_df: DataFrame, one: str, other: str) -> DataFrame:
    oriented_df = edges_df.select(
        greatest(one, other).alias("node"), least(one, other).alias("root")
    )
    return oriented_df.filter("node != root")


def _is_star_forest(pointers_df: DataFrame) -> bool:
    """Return whether no node has multiple outgoing pointers, or both an outgoing and an incoming pointer."""
    endpoints_df = pointers_df.select(
        posexplode(array("root", "node")).alias("points", "vertex")
    )
    degrees_df = endpoints_df.groupBy("vertex").agg(
        F.max("points").alias("points"), count("*").alias("ends")
    )
    return degrees_df.filter("points = 1 AND ends > 1").count() == 0


def _hook_and_jump(pointers_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Redirect each node's smallest parent pointer to its grandparent, and use its other pointers to merge trees."""
    parents_df = scratch.keep(
        pointers_df.groupBy("node").agg(F.min("root").alias("root"))
    )
    ancestors_df = with_component_root(
        with_component_root(pointers_df, "node", parents_df, "parent"),
        "root",
        parents_df,
        "beyond",
    )
    rewired_df = ancestors_df.withColumn(
        "near", when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    )
    return _to_parent_pointers(rewired_df, "near", "beyond").distinct()


def _contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), LINKS_PER_BLOCK):
            block.append(batch.slice(start, LINKS_PER_BLOCK))
            if sum(map(len, block)) >= LINKS_PER_BLOCK:
                yield _contract_block(pa.concat_batches(block))
                block = []
    if block:
        yield _contract_block(pa.concat_batches(block))


def _contract_block(block: pa.RecordBatch) -> pa.RecordBatch:
    vertices = pa.concat_arrays(block.columns).unique().sort()
    src, dst = (
        pc.index_in(endpoints, vertices).to_numpy() for endpoints in block.columns
    )
    parent = np.arange(len(vertices))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_cross_edge = parent[src] != parent[dst]
        src = parent[src[is_cross_edge]]
        dst = parent[dst[is_cross_edge]]
    non_roots = np.flatnonzero(parent != np.arange(len(vertices)))
    return pa.RecordBatch.from_arrays(
        [vertices.take(non_roots), vertices.take(parent[non_roots])],
        schema=block.schema,
    )

"""Connected components of grid cells that are linked to nearby cells.

Links are local, so most fall within one block of cells, and each block is processed by a single task. The few links
that cross block boundaries are then processed in blocks 16 times as wide, merging the components found so far. The
number of iterations is bounded by the grid size rather than the graph diameter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.grid import PACKED_AXIS_BITS
from pulsegrid.staging import materialize, materialize_with_metrics

BLOCK_BITS = (9, 13, 17, 21, PACKED_AXIS_BITS)


def label_components(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component``, the smallest packed ``cell`` connected to each cell by ``links`` between ``a`` and ``b``."""
    labelled = cells.withColumn("component", F.col("cell"))
    links = links.select("a", "b")
    for bits in BLOCK_BITS:
        crosses_blocks = _block("a", bits) != _block("b", bits)
        links, metrics = materialize_with_metrics(
            links, crossing=F.count_if(crosses_blocks)
        )
        local_links = links.where(~crosses_blocks).withColumn(
            "block", _block("a", bits)
        )
        roots = materialize(
            local_links.groupBy("block").applyInArrow(
                solve_block, "node bigint, root bigint"
            )
        )
        labelled = _relabel(labelled, "component", roots)
        if not metrics["crossing"]:
            break
        # A component's label is one of its cells, so relabelled links still identify the blocks they connect.
        links = _relabel(
            _relabel(links.where(crosses_blocks), "a", roots), "b", roots
        ).distinct()
    return labelled


def _block(cell: str, bits: int) -> Column:
    low_bits = (1 << bits) - 1
    return F.col(cell).bitwiseOR(low_bits << PACKED_AXIS_BITS | low_bits)


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def solve_block(links: pa.Table) -> pa.Table:
    """Map each non-root node to the smallest node in its component, using union-find with path compression."""
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    a, b = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
    is_non_root = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]})

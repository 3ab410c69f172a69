"""Iterative graph algorithms on edge DataFrames.

Each algorithm runs until convergence, with no iteration limit, and truncates its lineage by
checkpointing to the shared directory, so losing an executor costs at most one pass.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from earshot.operators.partitioning import fan_out, join_summary
from earshot.sources.locations import materialize

BLOCK_ROWS = 500_000
_PARTS_PER_BLOCK = 512


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for each linked node except the roots, each component's smallest node.

    ``links`` has two node columns. Each task first reduces its own edges to a forest with
    union-find. The alternating large-star/small-star algorithm (Kiveris et al., 2014) then merges
    the forests, in a number of passes that is logarithmic in the component size.
    """
    edges = links.toDF("node", "root")
    edges = materialize(edges.mapInArrow(_compute_local_forests, edges.schema))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _compute_local_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        parent.clear()
        for src, dst in zip(*batch.to_pydict().values()):
            smaller_root, larger_root = sorted((find_root(src), find_root(dst)))
            parent[larger_root] = smaller_root
        child_nodes = [node for node in parent if find_root(node) != node]
        yield pa.record_batch(
            [child_nodes, list(map(find_root, child_nodes))], schema=batch.schema
        )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(F.least("node", "root")).alias("least")
    )
    return join_summary(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = _with_min_neighbour(edges.union(edges.select("root", "node")))
    larger_neighbours = symmetric_edges.where(F.col("root") > F.col("node"))
    return larger_neighbours.select("root", "least").toDF("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    endpoints = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "root")), "least"
    )
    return (
        endpoints.toDF("node", "root").where(F.col("node") != F.col("root")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    steps_per_pass: int = 8,
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``rank``, within ``tolerance`` of its true value.

    ``edges`` has ``source``, ``target`` and ``share``, the transition probability. An isolated
    node can be included as a self-loop with share 0.

    The loop solves ``x = 1 + damping * flow(x)``, which is proportional to PageRank and needs no
    global sum for dangling nodes. In that system each node's relative error is bounded by the
    largest change in one step, and normalizing to a sum of 1 at most doubles it.
    """
    edges = materialize(edges.select("source", "target", "share"))
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    # Zero-weight self-loops keep every node in the result and carry its previous rank forward.
    edges = materialize(edges.union(nodes.select("node", "node", F.lit(0.0))))
    join_condition = F.col("source") == F.col("node")
    target_node = F.col("target").alias("node")
    updated_rank = (1 + damping * F.sum(F.col("share") * F.col("rank"))).alias("rank")
    previous_rank = F.max(
        F.when(F.col("source") == F.col("target"), F.col("rank"))
    ).alias("before")
    ranks = nodes.withColumn("rank", F.lit(1 / (1 - damping)))
    while True:
        for _ in range(steps_per_pass):
            ranks = (
                edges.join(ranks, join_condition)
                .groupBy(target_node)
                .agg(updated_rank, previous_rank)
            )
        ranks = materialize(ranks)
        if ranks.where(
            F.abs(F.col("rank") - F.col("before")) > tolerance / 2.5
        ).isEmpty():
            total_rank = ranks.select(F.sum("rank")).scalar()
            return ranks.select("node", (F.col("rank") / total_rank).alias("rank"))


def propagate_min_labels(
    edges: DataFrame,
    labels: DataFrame,
    group: str,
    node: str,
    unit: Sequence[str],
    relax: Callable[[pa.Table], Iterable[tuple]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Propagate labels along edges until no node's label decreases, as in shortest-path search.

    Each group's edges are partitioned into blocks of about ``block_rows`` rows. In each pass, every
    block propagates labels along its own edges, and the minimum label per node is kept. A group
    that fits in one block converges in one pass. Later passes process only the stale parts of a
    block: those that have not yet seen an improved label for one of their nodes. Labels are
    cogrouped with the edges, once per node and block, so an edge is shuffled at most once per pass.

    Args:
        edges: Materialized rows with ``group``, ``node`` and any columns that ``relax`` needs.
        labels: ``group``, ``node`` and the label columns, which are compared lexicographically.
        group: The column that identifies independent subgraphs; no edge spans two groups.
        node: The join key used to look up an edge's current label.
        unit: Columns on which rows with equal values must be assigned to the same block.
        relax: Takes a block's edges with their labels, null where there is none yet. Returns the
            resulting candidate labels, as tuples that start with the node.
        block_rows: Target number of edges per block, which bounds a task's memory use.
    """
    node_keys = [group, node]
    block_keys = [group, "block"]
    part_keys = [group, "part"]
    label_columns = [name for name in labels.columns if name not in node_keys]
    labels = labels.select(
        *node_keys, *label_columns, F.lit(None).cast("long").alias("origin")
    )
    schema = labels.schema.toNullable()
    row_type = pa.struct(to_arrow_schema(schema))

    def relax_block(block: pa.Table, block_labels: pa.Table) -> pa.Table:
        group_id = block[group][0].as_py()
        block_id = block["block"][0].as_py()
        label_indices = pc.index_in(block[node], block_labels[node].combine_chunks())
        for name in label_columns:
            block = block.append_column(name, block_labels[name].take(label_indices))
        candidates = [(group_id, *candidate, block_id) for candidate in relax(block)]
        return pa.Table.from_struct_array(pa.array(candidates, row_type))

    def select_min_labels(candidates: DataFrame) -> DataFrame:
        """Keep each node's minimum label. Existing labels win ties, so only updates set ``origin``."""
        min_labels = candidates.groupBy(*node_keys).agg(
            F.min(F.struct(*label_columns, "origin")).alias("label")
        )
        return min_labels.select(*node_keys, "label.*")

    def run_pass(
        blocks: DataFrame, block_nodes: DataFrame, current_labels: DataFrame
    ) -> DataFrame:
        current_labels = current_labels.drop("origin")
        labels_by_block = (
            block_nodes.join(current_labels, node_keys)
            .drop("part")
            .distinct()
            .groupBy(*block_keys)
        )
        partitioned_edges = fan_out(
            blocks.drop("part"), *block_keys, at_least=n_edges // BLOCK_ROWS
        )
        candidates = (
            partitioned_edges.groupBy(*block_keys)
            .cogroup(labels_by_block)
            .applyInArrow(relax_block, schema)
        )
        return select_min_labels(
            candidates.unionByName(current_labels, allowMissingColumns=True)
        )

    group_sizes = materialize(edges.groupBy(group).agg(F.count("*").alias("n_edges")))
    n_edges, max_group_size = group_sizes.agg(
        *(F.zeroifnull(agg_fn("n_edges")) for agg_fn in (F.sum, F.max))
    ).first()
    n_blocks = F.ceil(F.col("n_edges") / block_rows)
    unit_hash = F.xxhash64(*unit)
    bucket_columns = {
        "block": F.pmod(unit_hash, n_blocks),
        "part": F.pmod(unit_hash, n_blocks * _PARTS_PER_BLOCK),
    }
    blocks = edges.join(group_sizes, group).withColumns(bucket_columns).drop("n_edges")
    block_nodes = materialize(blocks.select(*node_keys, *bucket_columns).distinct())
    labels = run_pass(blocks, block_nodes, materialize(select_min_labels(labels)))
    if max_group_size <= block_rows:
        return labels.drop("origin")
    visited_parts = block_nodes.select(*part_keys).distinct()
    is_unseen_update = (F.col("origin") != F.col("block")) | F.col("visited").isNull()
    while True:
        labels = materialize(labels)
        updates = block_nodes.join(labels.where(F.col("origin").isNotNull()), node_keys)
        updates = updates.join(
            visited_parts.withColumn("visited", F.lit(True)), part_keys, "left"
        )
        stale_parts = materialize(
            updates.where(is_unseen_update).select(*part_keys).distinct()
        )
        if stale_parts.isEmpty():
            return labels.drop("origin")
        pass_inputs = (
            df.join(stale_parts, part_keys, "semi") for df in (blocks, block_nodes)
        )
        labels, visited_parts = run_pass(*pass_inputs, labels), stale_parts

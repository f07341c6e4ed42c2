"""Connected components over integer node ids, with one shuffle per iteration."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, sort_array

from starplate.llm.words import mixed
from starplate.llm.working import Store
from starplate.operators.joins import skew_join

EDGES_PER_BLOCK = 1_000_000


def merge_components(
    df: DataFrame, edges_df: DataFrame, store: Store, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Relabel ``component`` in ``df`` so that components connected by edges (``a``, ``b``) share one label.

    Each block of edges is contracted to its local components within a task. A node that appears in several
    blocks connects their components, and those edges form the next, smaller graph. A node has at most one row
    per block, so high-degree nodes do not create hot keys, and no task holds much more than one block.
    """
    root_dfs = []
    while num_edges := edges_df.count():
        roots_df = _find_block_roots(
            edges_df.select("a", "b").coalesce(-(-num_edges // block_size)),
            block_size,
            seed=len(root_dfs),
        )
        root_dfs.append(
            store(
                roots_df.groupBy("node").agg(
                    sort_array(collect_set("root")).alias("roots")
                )
            )
        )
        edges_df = root_dfs[-1].selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )
        if not edges_df.isEmpty():
            edges_df = store(edges_df.distinct())

    # Compose the label mappings in reverse order to keep all but the final join small.
    label_dfs = [
        iteration_df.selectExpr("node", "roots[0] AS component")
        for iteration_df in root_dfs
    ]
    while len(label_dfs) > 1:
        next_labels_df = label_dfs.pop()
        label_dfs[-1] = store(_relabel_components(label_dfs[-1], next_labels_df))
    return _relabel_components(df, label_dfs[0]) if label_dfs else df


def _relabel_components(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    joined_df = skew_join(
        df, labels_df.toDF("component", "merged_into"), ["component"], "left"
    )
    return joined_df.withColumn(
        "component", coalesce("merged_into", "component")
    ).select(*df.columns)


def _find_block_roots(edges_df: DataFrame, block_size: int, seed: int) -> DataFrame:
    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            if sum(edges.shape[1] for edges in buffer) >= block_size:
                yield _find_roots(np.hstack(buffer), seed)
                buffer = []
        if buffer:
            yield _find_roots(np.hstack(buffer), seed)

    return edges_df.mapInArrow(contract_blocks, "node long, root long")


def _find_roots(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Map each node to its component's root, chosen by random priority so that even long chains contract quickly."""
    nodes = np.unique(edges)
    order = np.argsort(mixed(mixed(nodes.view(np.uint64)) + np.uint64(seed)))
    edges = np.argsort(order)[np.searchsorted(nodes, edges)]
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch({"node": nodes[order], "root": nodes[order][parents]})

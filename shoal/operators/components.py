"""Connected components for graphs of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoal.errors import ConvergenceError
from shoal.functions.sql import aliased_columns
from shoal.operators.joins import lookup_join
from shoal.operators.staging import Sized, checkpoint, scratch_tables
from shoal.session import MAX_TASK_ROWS, size_limit


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing `a[i]` and `b[i]` (vectorised union-find), labelling each by its lowest index."""
    while (unmerged := labels[a] != labels[b]).any():
        a = labels[a[unmerged]]
        b = labels[b[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def connected_components(edges: Sized, max_passes: int = 100) -> Sized:
    """Return the `component` of every `node` in the bigint edges (`a`, `b`), identified by one of its nodes.

    Each pass merges every node into the node with the lowest hash among itself and its neighbours
    (randomised contraction; Bögeholz, Brand and Todor 2020). This shrinks the graph by a constant
    factor regardless of its diameter. Once the remaining edges fit in one task, they are labelled there.
    """
    spark = edges.frame.sparkSession
    max_task_rows = size_limit(spark, MAX_TASK_ROWS)
    max_nodes = 2 * edges.rows
    if edges.rows <= max_task_rows:
        return Sized(_label_in_single_partition(edges.frame), max_nodes)

    with scratch_tables(spark) as stage:
        mappings = []
        while edges.rows > max_task_rows:
            if len(mappings) == max_passes:
                raise ConvergenceError(
                    f"{edges.rows} edges are still unmerged after {max_passes} passes"
                )
            hash_expr = f"xxhash64(other, {len(mappings)})"
            adjacency = edges.frame.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
            )
            mapping = stage(
                adjacency.groupBy("node").agg(
                    *aliased_columns(component=f"min_by(other, {hash_expr})")
                )
            )
            relabelled = lookup_join(
                edges.frame.select("a", "b"),
                mapping.select("node AS a", "component AS new_a"),
                ["a"],
            )
            relabelled = lookup_join(
                relabelled, mapping.select("node AS b", "component AS new_b"), ["b"]
            ).filter("new_a != new_b")
            edges = stage(
                relabelled.selectExpr(
                    "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
                ).distinct()
            )
            mappings.append(mapping)

        components = stage(_label_in_single_partition(edges.frame))
        for mapping in reversed(mappings):
            final_labels = components.select("node AS component", "component AS merged")
            resolved = lookup_join(mapping.frame, final_labels, ["component"], "left")
            components = stage(
                resolved.selectExpr("node", "coalesce(merged, component) AS component")
            )
        return components.derive(checkpoint(components.frame))


def with_component(
    df: DataFrame, node_col: str, components: Sized, output_col: str = "component"
) -> DataFrame:
    """Set `output_col` to the component of `node_col`; an isolated node is its own component."""
    joined = lookup_join(
        df,
        components.select(f"node AS {node_col}", "component AS _joined"),
        [node_col],
        "left",
    )
    return joined.withColumn(output_col, expr(f"coalesce(_joined, {node_col})")).drop(
        "_joined"
    )


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_partition(batches):
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        nodes, endpoint_indices = np.unique(
            np.stack([table["a"].to_numpy(), table["b"].to_numpy()]),
            return_inverse=True,
        )
        labels = merge_labels(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})

    return (
        edges.select("a", "b")
        .coalesce(1)
        .mapInArrow(label_partition, "node bigint, component bigint")
    )

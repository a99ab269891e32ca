"""Prune a fitted random forest to a smaller depth without retraining.

Trees are built level by level. Given the same examples, seed and number of trees, truncating a deep
forest is therefore equivalent to fitting one with the smaller depth.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from tillscope.storage.files import SharedPath
from tillscope.storage.scratch import working_folder

# Field values that mark a leaf node in a saved model.
_LEAF = {
    "gain": -1.0,
    "leftChild": -1,
    "rightChild": -1,
    "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1},
}


def prune_forest(
    spark: SparkSession, forest: RandomForestClassificationModel, max_depth: int
) -> RandomForestClassificationModel:
    """Return ``forest`` with every tree truncated to ``max_depth``.

    Tree nodes are only accessible through the saved model. The number collected to the driver is
    bounded by the size of the forest, not the size of the data.
    """
    if max_depth >= forest.getMaxDepth():
        return forest
    with working_folder(spark, "forest") as temp_dir:
        source_path, pruned_path = (
            SharedPath(spark, f"{temp_dir}/{name}") for name in ("deep", "shallow")
        )
        forest.copy({forest.maxDepth: max_depth}).write().session(spark).save(
            str(source_path)
        )
        node_table = spark.read.parquet(f"{source_path}/data").toArrow()
        trees = defaultdict(dict)
        for row in node_table.to_pylist():
            trees[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]
        pruned_nodes = [
            {"treeID": tree_id, "nodeData": node}
            for tree_id, nodes in trees.items()
            for node in _truncate_tree(nodes, nodes[0], max_depth)
        ]
        pruned_df = spark.createDataFrame(
            pa.Table.from_pylist(pruned_nodes, node_table.schema)
        )
        pruned_df.coalesce(1).write.parquet(f"{pruned_path}/data")
        for name in set(source_path.names()) - {"data"}:
            (source_path / name).move_to(pruned_path / name)
        return (
            RandomForestClassificationModel.read().session(spark).load(str(pruned_path))
        )


def _truncate_tree(
    nodes: dict[int, dict], root: dict, depth: int, start_id: int = 0
) -> list[dict]:
    """Return ``root`` and ``depth`` levels below it in preorder, renumbered from ``start_id``.

    As in MLlib training, sibling leaves that predict the same class are merged into their parent.
    """
    if depth > 0 and root["leftChild"] >= 0:
        left = _truncate_tree(nodes, nodes[root["leftChild"]], depth - 1, start_id + 1)
        right = _truncate_tree(
            nodes, nodes[root["rightChild"]], depth - 1, start_id + 1 + len(left)
        )
        if len(left + right) > 2 or left[0]["prediction"] != right[0]["prediction"]:
            id_fields = {
                "id": start_id,
                "leftChild": left[0]["id"],
                "rightChild": right[0]["id"],
            }
            return [root | id_fields, *left, *right]
    return [root | _LEAF | {"id": start_id}]

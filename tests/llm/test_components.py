import random

import pyarrow as pa

from tests.llm.support import find_connected_components, min_non_null
from tests.support import assert_rows_equal
from tillscope.llm.components import EDGE_SCHEMA, label_components
from tillscope.llm.tasks import rebatch_by_bytes, rebatch_by_group


def test_labels_long_paths_stars_and_isolated_nodes_with_min_id(spark, cluster_plans):
    nodes = random.Random(0).sample(range(900), 900)
    path, star = nodes[:400], nodes[400:800]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        (path[1], path[0]),
    ]
    first_ids = [None if node % 7 == 0 else 5000 - node for node in range(900)]
    labelled_df = label_components(
        spark.createDataFrame(enumerate(first_ids), "node long, first_id long"),
        spark.createDataFrame(edges, EDGE_SCHEMA),
    )
    expected = [
        (node, min(component), min_non_null(first_ids[member] for member in component))
        for node, component in enumerate(find_connected_components(900, edges))
    ]
    assert_rows_equal(labelled_df.select("node", "root", "component_id"), expected)


def test_rebatch_by_bytes_splits_after_row_that_reaches_limit():
    texts = ["x" * size for size in (2, 2, 100, 0, 0, 0, 12, 2)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=3)
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(iter(batches), "text", 20)
    ]
    assert rebatched == [texts[:2], texts[2:3], texts[3:6], texts[6:7], texts[7:]]


def test_rebatch_by_group_does_not_split_groups():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4, 5, 5]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=2)
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(iter(batches), ["key"], 3)
    ]
    assert rebatched == [[1, 1, 1, 1, 1], [2, 3, 3, 3], [4, 5, 5]]

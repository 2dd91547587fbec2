"""Compute the connected components of the near-duplicate graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from veilhouse.llm.batches import Batches, map_batches
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_count,
)

LINKS_SCHEMA = "id bigint, root bigint"

# Number of links a task buffers before contracting them.
LINKS_PER_BATCH = 1 << 20


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with their component's smallest node, given links from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def to_link_batch(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build a ``LINKS_SCHEMA`` batch that links each non-root node to its root."""
    is_non_root = ids != ids[roots]
    return pa.record_batch({"id": ids[is_non_root], "root": ids[roots[is_non_root]]})


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return each ``id`` that is connected to a smaller id, with its component's minimum id as ``root``.

    ``links_df`` holds undirected links between ``id`` and ``root``. Each iteration relinks an id's other roots to
    its minimum root, then points every link at its root's root (pointer jumping). This halves path lengths and never
    adds a link. Iterations are materialized, so none is recomputed after executor loss, and high-degree ids are salted.
    """
    previous_dfs = []
    while True:
        links_df = links_df.select(
            greatest("id", "root").alias("id"), least("id", "root").alias("root")
        )
        links_df = materialize(
            map_batches(
                links_df.filter("id != root").distinct(),
                _contract_partition_links,
                LINKS_SCHEMA,
            )
        )
        release_materialized(*previous_dfs)
        endpoints_df = links_df.selectExpr(
            "inline(array(struct(id, root), struct(root AS id, bigint(null) AS root)))"
        )
        is_unconverged = (F.min("root") < F.max("root")) | (count("root") < count("*"))
        nodes_df = endpoints_df.groupBy("id").agg(
            F.min("root").alias("least"), is_unconverged.alias("is_unsettled")
        )
        nodes_df, unconverged_count = materialize_with_count(
            nodes_df.dropna(subset="least"), col("is_unsettled")
        )
        min_roots_df = nodes_df.select("id", "least")
        previous_dfs = [links_df, nodes_df]
        if not unconverged_count:
            return min_roots_df.withColumnRenamed("least", "root")
        relinked_df = join_lookup(links_df, min_roots_df, ["id"]).selectExpr(
            "if(root = least, id, root) AS id", "least AS root"
        )
        links_df = join_lookup(relinked_df, min_roots_df, {"root": "id"}).selectExpr(
            "id", "coalesce(least, root) AS root"
        )


def _contract_partition_links(batches: Batches) -> Batches:
    """Link each id directly to the smallest connected id seen locally by this task, preserving connectivity."""
    buffer, link_count = [], 0
    for batch in batches:
        buffer.append(batch)
        link_count += len(batch)
        if link_count >= LINKS_PER_BATCH:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer, link_count = [], 0
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    ids, node_indices = np.unique(
        np.concatenate([links["id"], links["root"]]), return_inverse=True
    )
    return to_link_batch(ids, find_local_roots(len(ids), *node_indices.reshape(2, -1)))

"""Conversions between Arrow and NumPy, and aggregation of a task's links to one row per node."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1).astype(dtype)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    tiny = np.finfo(vectors.dtype).tiny
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True, initial=0), tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def summarize_links(nodes: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce links between rows of `nodes` to each linked `node`, its component's minimum and its neighbours' copies."""
    node_ids, node_index = np.unique(nodes["node"].to_numpy(), return_inverse=True)
    copies = nodes["copies"].to_numpy()
    link_counts = np.zeros(len(node_ids), np.int64)
    np.add.at(link_counts, node_index[src], copies[dst])
    np.add.at(link_counts, node_index[dst], copies[src])

    root = np.arange(len(node_ids))
    src, dst = node_index[src], node_index[dst]
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    linked = link_counts > 0
    return pa.table(
        {
            "node": node_ids[linked],
            "root": node_ids[root[linked]],
            "links": link_counts[linked],
        }
    )

"""Pairwise moment sums between two blocks of series, computed by matrix multiplication.

A panel is a sparse matrix of one block's values over one time range (`stretch`). Its `cells` are flat indices,
row * width + column. A tile is a pair of blocks.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

# Indices of the sums in a tile. Each sum covers only the timestamps at which both series have a value.
COUNT, LEFT, RIGHT, LEFT_SQUARES, RIGHT_SQUARES, PRODUCTS = range(6)

# A variance below this fraction of the mean square is treated as rounding error in a constant series.
_VARIANCE_EPSILON = 1e-12


def _iter_panels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, ...], int, np.ndarray, np.ndarray]]:
    for batch in batches:
        tiles = zip(
            *(
                batch[name].to_pylist()
                for name in ("left", "right", "first_task", "last_task")
            ),
            strict=True
        )
        for tile, time_bucket, cells, values in zip(
            tiles, batch["stretch"], batch["cells"], batch["values"], strict=True
        ):
            yield tile, time_bucket.as_py(), cells.values.to_numpy(), values.values.to_numpy()


def _to_dense(
    cells: np.ndarray, values: np.ndarray, rows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the given rows of a panel as a zero-filled dense matrix, and a 0/1 mask of the values present."""
    is_selected = np.isin(cells // width, rows)
    indices = (
        np.searchsorted(rows, cells[is_selected] // width),
        cells[is_selected] % width,
    )
    dense, mask = np.zeros((2, len(rows), width))
    dense[indices], mask[indices] = values[is_selected], 1
    return dense, mask


def multiply(width: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each tile's sums from panels sorted by tile, time range and block, holding two panels at a time.

    The sums are split into row strips, one for each of the tile's tasks to aggregate. A strip's `offset` is the index
    of its first series in the left block.
    """
    for (left, right, first_task, last_task), panels in groupby(
        _iter_panels(batches), key=lambda panel: panel[0]
    ):
        sums = np.zeros((6, width, width))
        for _, bucket_panels in groupby(panels, key=lambda panel: panel[1]):
            sides = [panel[2:] for panel in bucket_panels]
            if left != right and len(sides) == 1:
                continue
            common_rows = np.intersect1d(sides[0][0] // width, sides[-1][0] // width)
            (x, has_x), (y, has_y) = _to_dense(
                *sides[0], common_rows, width
            ), _to_dense(*sides[-1], common_rows, width)
            factors = [
                (has_x, has_y),
                (x, has_y),
                (has_x, y),
                (x * x, has_y),
                (has_x, y * y),
                (x, y),
            ]
            for total, (lhs, rhs) in zip(sums, factors, strict=True):
                total += lhs.T @ rhs
        strips = np.array_split(
            np.arange(width), min(last_task - first_task + 1, width)
        )
        for task, strip in enumerate(strips, first_task):
            key_columns = {
                "task": pa.array([task], pa.int32()),
                "left": [left],
                "right": [right],
                "offset": strip[:1],
            }
            yield pa.record_batch(key_columns | {"sums": [sums[:, strip].tobytes()]})


def correlated(
    width: int, threshold: float, min_count: int, partials: pa.Table
) -> pa.Table:
    """Return edges that preserve the connected components of one strip's above-threshold correlation graph.

    Each series is linked to the smallest id in its component, so there are fewer edges than series.
    """
    left, right, offset = (
        partials[name][0].as_py() for name in ("left", "right", "offset")
    )
    sums = sum(
        np.frombuffer(partial.as_buffer()) for partial in partials["sums"]
    ).reshape(6, -1, width)
    count = sums[COUNT]
    scaled_variances = []
    for sum_idx, squares_idx in ((LEFT, LEFT_SQUARES), (RIGHT, RIGHT_SQUARES)):
        scaled_variance = count * sums[squares_idx] - sums[sum_idx] ** 2
        scaled_variances.append(
            np.where(
                scaled_variance > _VARIANCE_EPSILON * count * sums[squares_idx],
                scaled_variance,
                np.nan,
            )
        )
    correlation = (count * sums[PRODUCTS] - sums[LEFT] * sums[RIGHT]) / np.sqrt(
        scaled_variances[0] * scaled_variances[1]
    )
    rows, columns = np.nonzero((count >= min_count) & (correlation > threshold))

    nodes, src = np.unique(
        np.append(rows + offset + left * width, columns + right * width),
        return_inverse=True,
    )
    dst = np.roll(src, len(rows))
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "other": nodes[roots[is_leaf]]})

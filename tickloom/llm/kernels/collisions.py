"""Query-aware LSH collision counting over one shard of vectors (Gan et al., 2012; Huang et al., 2015)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.kernels.arrays import to_matrix

# Half a window's width, as a multiple of the search radius.
_WINDOW_FACTOR = 1.2
_SLOWEST_GROWTH, _FASTEST_GROWTH = 1.1, 8.0
_QUERY_BATCH_SIZE = 128
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.float64()}
)


def collision_threshold(projections: int, miss_rate: float) -> int:
    """Return the highest collision threshold that keeps misses at the search radius within `miss_rate` (minimum 1)."""
    collision_prob = math.erf(_WINDOW_FACTOR / math.sqrt(2))
    pmf = np.ones(1)
    for _ in range(projections):
        pmf = np.convolve(pmf, [1 - collision_prob, collision_prob])
    return max(1, int(np.searchsorted(np.cumsum(pmf), miss_rate, "right")))


class _Shard:
    """A shard of vectors, with sorted projected values and their row indices for each random projection."""

    def __init__(self, rows: pa.Table, directions: np.ndarray):
        self.ids = rows["id"].to_numpy()
        self.vectors = to_matrix(rows["vector"])
        positions = directions @ self.vectors.T
        self.rows = np.argsort(positions, axis=1)
        self.positions = np.take_along_axis(positions, self.rows, axis=1)

    def windows(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return the window's start and stop indices in the sorted array for each query and projection."""
        half_widths = _WINDOW_FACTOR * radii
        bounds = [
            (
                np.searchsorted(values, centre - half_widths, "left"),
                np.searchsorted(values, centre + half_widths, "right"),
            )
            for values, centre in zip(self.positions, centres.T, strict=True)
        ]
        return np.transpose(bounds, (2, 0, 1))


class _QueryState:
    """Search state for one query: its windows, collision counts and nearest verified candidates."""

    def __init__(
        self, shard: _Shard, query_id: int, vector: np.ndarray, centres: np.ndarray
    ):
        self.shard = shard
        self.query_id = query_id
        self.vector = vector
        self.centres = centres
        max_offset = np.abs(shard.positions[:, [0, -1]] - centres[:, None]).max()
        self.radius = max_offset / len(shard.ids)
        self.window = None
        self.collisions = np.zeros(len(shard.ids), np.int32)
        self.unverified = shard.ids != query_id
        self.ids = np.empty(0, np.int64)
        self.distances = np.empty(0)

    def widen(self, window: np.ndarray) -> None:
        """Count collisions for rows newly covered by wider windows, without rebuilding a table (virtual rehashing)."""
        previous = window[:, [0, 0]] if self.window is None else self.window
        new_rows = []
        for rows, (start, stop), (old_start, old_stop) in zip(
            self.shard.rows, window.tolist(), previous.tolist()
        ):
            new_rows += rows[start:old_start], rows[old_stop:stop]
        self.collisions += np.bincount(
            np.concatenate(new_rows), minlength=len(self.collisions)
        )
        self.window = window

    def verify(self, threshold: int, k: int) -> None:
        """Compute exact distances for rows that newly reached the collision threshold, and update the top k."""
        candidates = np.flatnonzero(self.unverified & (self.collisions >= threshold))
        self.unverified[candidates] = False
        ids = np.append(self.ids, self.shard.ids[candidates])
        distances = np.append(
            self.distances,
            np.linalg.norm(self.shard.vectors[candidates] - self.vector, axis=1),
        )
        order = np.lexsort((ids, distances))
        top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        self.ids, self.distances = ids[top_k], distances[top_k]

    def grow(self, threshold: int, k: int) -> bool:
        """Increase the search radius. Return False if it already covers k verified rows or none are left to verify."""
        kth_distance = self.distances[-1] if len(self.ids) == k else np.inf
        if not (self.radius < kth_distance and self.unverified.any()):
            return False
        # Collisions grow at most in proportion to the radius, so this step does not overshoot.
        kth_index = -min(k + 1, len(self.collisions))
        required_growth = threshold / max(
            np.partition(self.collisions, kth_index)[kth_index], 1
        )
        growth = min(max(required_growth, _SLOWEST_GROWTH), _FASTEST_GROWTH)
        self.radius = min(max(self.radius * growth, np.finfo(float).tiny), kth_distance)
        return True


@dataclass(frozen=True)
class CollisionSearch:
    """Finds `k` neighbours among vectors that collide with a query on at least `threshold` of the `projections`."""

    k: int
    projections: int
    threshold: int
    seed: int

    def search_shard(self, rows: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each query's nearest neighbours in one shard, excluding the row with the query's own id."""
        results = [_RESULT_SCHEMA.empty_table()]
        if len(rows) and len(queries):
            directions = np.random.default_rng(self.seed).standard_normal(
                (self.projections, rows["dim"][0].as_py())
            )
            shard = _Shard(rows, directions)
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                batch = queries.slice(start, _QUERY_BATCH_SIZE)
                query_rows = zip(
                    batch["id"].to_pylist(), to_matrix(batch["vector"]), strict=True
                )
                results.append(
                    self._run(
                        shard,
                        [
                            _QueryState(shard, query_id, vector, directions @ vector)
                            for query_id, vector in query_rows
                        ],
                    )
                )
        pairs = pa.concat_tables(results).group_by(
            ["query_id", "id"], use_threads=False
        )
        return pairs.aggregate([("distance", "min")]).rename_columns(
            {"distance_min": "distance"}
        )

    def _run(self, shard: _Shard, states: list[_QueryState]) -> pa.Table:
        active = states
        while active:
            centres = np.array([state.centres for state in active])
            radii = np.array([state.radius for state in active])
            for state, window in zip(
                active, shard.windows(centres, radii), strict=True
            ):
                state.widen(window)
                state.verify(self.threshold, self.k)
            active = [state for state in active if state.grow(self.threshold, self.k)]
        results = [
            (np.full(len(state.ids), state.query_id), state.ids, state.distances)
            for state in states
        ]
        return pa.table(
            [np.concatenate(column) for column in zip(*results, strict=True)],
            schema=_RESULT_SCHEMA,
        )

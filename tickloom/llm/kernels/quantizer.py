"""Inverted file index with product-quantised residuals (IVF-PQ) for fixed-size unit vectors (Jegou et al., 2011)."""

import math
from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa

from tickloom.llm.kernels.arrays import (
    summarize_links,
    to_list_array,
    to_matrix,
    normalize_rows,
)

_SUBSPACE_WIDTH = 4
_CODEBOOK_SIZE = 64
_TUNING_ROWS = 4096
_CHUNK_ROWS = 512
_KMEANS_ITERATIONS = 8
# Rounding tolerance for distances to quantised vectors, which are computed in single precision.
_TOLERANCE = 1e-4


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(
        np.add.outer((points**2).sum(axis=1), (centroids**2).sum(axis=1))
        - 2 * points @ centroids.T,
        0,
    )


def _chunk_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_ROWS) for start in range(0, n_rows, _CHUNK_ROWS)
    ]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _squared_distances(points[chunk], centroids).argmin(axis=1)
            for chunk in _chunk_slices(len(points))
        ]
    )


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm with the first points as initial centroids. Assumes the points are in random order."""
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors, math.ceil(vectors.shape[1] / _SUBSPACE_WIDTH), axis=1
    )


def _to_bitmap_matrix(bitmaps: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(bitmaps.to_pylist()), np.uint8).reshape(
        len(bitmaps), -1
    )


def _is_bit_set(
    bitmaps: np.ndarray, rows: np.ndarray | slice, positions: np.ndarray | int
) -> np.ndarray:
    return bitmaps[rows, positions // 8] & (128 >> positions % 8) > 0


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ index: coarse centroids (`centres`), a codebook per subspace, and a `margin` for probing other lists.

    Inverted lists are assigned round-robin to `shelves` buckets, so that short lists are stored and compared together.
    """

    threshold: float
    centres: np.ndarray
    codebooks: list[np.ndarray]
    margin: float = 0.0
    shelves: int = 1

    @property
    def radius(self) -> float:
        """The Euclidean distance between unit vectors whose cosine similarity equals the threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @classmethod
    def single_list(cls, dim: int, threshold: float) -> Self:
        """Create an untrained index that compares every pair exactly."""
        origin = np.zeros((1, dim))
        return cls(threshold, origin, _split_subspaces(origin))

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, threshold: float, recall: float
    ) -> Self:
        """Train on shuffled vectors. Centroids within the threshold are merged, so a tight cluster gets one list.

        A `recall` below 1 is tuned on held-out rows, because training rows lie unusually far from list boundaries.
        """
        n_held_out = min(_TUNING_ROWS, len(sample) // 2) if recall < 1 else 0
        held_out, sample = np.split(normalize_rows(sample), [n_held_out])
        centroids = _k_means(sample, n_lists)
        directions = normalize_rows(centroids)
        centroids = centroids[
            [
                not (directions[:i] @ vec >= threshold).any()
                for i, vec in enumerate(directions)
            ]
        ]
        codebook_sample = sample[:_TUNING_ROWS]
        residuals = (
            codebook_sample
            - centroids[_find_nearest_centroids(codebook_sample, centroids)]
        )
        index = cls(
            threshold,
            centroids,
            [_k_means(part, _CODEBOOK_SIZE) for part in _split_subspaces(residuals)],
        )
        return replace(index, margin=index._sufficient_margin(held_out, recall))

    def _sufficient_margin(self, sample: np.ndarray, recall: float) -> float:
        """Estimate the margin needed to reach `recall` on random pairs exactly at the similarity threshold.

        Two vectors' distances to the boundary between their lists sum to at most the distance between them, so half the
        radius guarantees full recall. That is also the fallback when the sample is too small to measure the miss rate.
        """
        if len(sample) * (1 - recall) < 1:
            return self.radius / 2 + _TOLERANCE
        points = np.resize(sample, (_TUNING_ROWS, sample.shape[1]))
        noise = np.random.default_rng(0).standard_normal(points.shape)
        # Boundaries are normal to directions of high variance, so pairs that differ along those cross them further.
        differences = np.roll(points, 1, axis=0) - points
        return max(
            float(np.quantile(self._border_gaps(points, offsets), recall))
            for offsets in (noise, differences)
        )

    def _border_gaps(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the margin needed to pair each point with a synthetic neighbour at the threshold along its offset."""
        tangents = normalize_rows(
            offsets - points * (offsets * points).sum(axis=1, keepdims=True)
        )
        neighbours = (
            self.threshold * points + math.sqrt(1 - self.threshold**2) * tangents
        )
        point_centroids, neighbour_centroids = (
            self.centres[_find_nearest_centroids(side, self.centres)]
            for side in (points, neighbours)
        )
        normals = normalize_rows(point_centroids - neighbour_centroids)
        midpoints = (point_centroids + neighbour_centroids) / 2
        boundary_distances = [
            np.abs(((side - midpoints) * normals).sum(axis=1))
            for side in (points, neighbours)
        ]
        return np.minimum(*boundary_distances)

    def encode(self, nodes: pa.RecordBatch) -> pa.RecordBatch:
        """Add each vector's list (`home`), bucket (`shelf`), residual `codes`, quantisation `error` and probe targets.

        `probes` is a bitmap of the lists to probe, and `shelves` holds the buckets that contain those lists.

        `core` flags vectors within half the threshold angle of their centroid. Any two core vectors of a list are
        guaranteed to match, so they do not probe their own list.
        """
        vectors = normalize_rows(to_matrix(nodes["vector"]))
        distances = _squared_distances(vectors, self.centres)
        rows = np.arange(len(vectors))
        list_ids = distances.argmin(axis=1)
        assigned_centroids = self.centres[list_ids]
        centroid_distances = np.sqrt(
            _squared_distances(assigned_centroids, self.centres)
        )
        probe_mask = (
            distances - distances[rows, list_ids][:, None]
            <= 2 * self.margin * centroid_distances
        )
        is_core = (vectors * normalize_rows(assigned_centroids)).sum(
            axis=1
        ) >= math.sqrt((1 + self.threshold) / 2) + 1e-9
        probe_mask[rows, list_ids] = ~is_core

        subspaces = zip(
            _split_subspaces(vectors - assigned_centroids), self.codebooks, strict=True
        )
        codes = np.stack(
            [_find_nearest_centroids(part, codebook) for part, codebook in subspaces],
            axis=1,
        )
        bucket_mask = np.zeros((len(vectors), self.shelves), bool)
        query_rows, probed_lists = np.nonzero(probe_mask)
        bucket_mask[query_rows, probed_lists % self.shelves] = True
        new_columns = {
            "home": pa.array(list_ids, pa.int32()),
            "shelf": pa.array(list_ids % self.shelves, pa.int32()),
            "core": pa.array(is_core),
            "probes": pa.array(
                map(bytes, np.packbits(probe_mask, axis=1)), pa.binary()
            ),
            "shelves": to_list_array(
                np.nonzero(bucket_mask)[1].astype(np.int32), bucket_mask.sum(axis=1)
            ),
            "codes": to_list_array(
                codes.astype(np.int8).ravel(), np.full(len(codes), codes.shape[1])
            ),
            "error": pa.array(
                np.linalg.norm(vectors - self._decoded(list_ids, codes), axis=1)
            ),
        }
        return pa.record_batch(
            [*nodes.columns, *new_columns.values()],
            names=[*nodes.schema.names, *new_columns],
        )

    def _decoded(self, list_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        residuals = [
            codebook[code]
            for codebook, code in zip(self.codebooks, codes.T, strict=True)
        ]
        return self.centres[list_ids] + np.hstack(residuals)

    def link_tile(self, members: pa.Table, queries: pa.Table) -> pa.Table:
        """Return summaries of the links between inverted list members and the queries that probe their list.

        The prefilter on codes accounts for each member's quantisation error, so it has no false negatives. If two
        vectors probe each other's lists, the pair is counted only when the query has the smaller node id.
        """
        sides = members, queries
        member_vectors, query_vectors = (
            normalize_rows(to_matrix(side["vector"])) for side in sides
        )
        member_ids, query_ids = (side["node"].to_numpy() for side in sides)
        member_list_ids, query_list_ids = (side["home"].to_numpy() for side in sides)
        member_probes, query_probes = (
            _to_bitmap_matrix(side["probes"]) for side in sides
        )
        decoded = self._decoded(member_list_ids, to_matrix(members["codes"], np.intp))
        max_squared_distance = (
            self.radius + members["error"].to_numpy()
        ) ** 2 + _TOLERANCE
        # A unit vector is within that distance of a decoded vector if and only if their dot product is at least this.
        min_dot = (1 + (decoded**2).sum(axis=1) - max_squared_distance) / 2
        decoded, min_dot, queries_f32 = (
            values.astype(np.float32) for values in (decoded, min_dot, query_vectors)
        )

        linked = np.zeros((len(members), len(queries)), bool)
        for list_id in np.unique(member_list_ids).tolist():
            member_rows = np.flatnonzero(member_list_ids == list_id)
            query_rows = np.flatnonzero(_is_bit_set(query_probes, slice(None), list_id))
            for member_chunk, query_chunk in product(
                _chunk_slices(len(member_rows)), _chunk_slices(len(query_rows))
            ):
                rows = member_rows[member_chunk]
                columns = query_rows[query_chunk]
                candidates = np.flatnonzero(
                    decoded[rows] @ queries_f32[columns].T >= min_dot[rows, None]
                )
                member_idx = rows[candidates // len(columns)]
                query_idx = columns[candidates % len(columns)]
                is_mutual_probe = _is_bit_set(
                    member_probes, member_idx, query_list_ids[query_idx]
                )
                keep_mask = (
                    query_ids[query_idx] < member_ids[member_idx]
                ) | ~is_mutual_probe
                member_idx = member_idx[keep_mask]
                query_idx = query_idx[keep_mask]
                for chunk in _chunk_slices(len(member_idx)):
                    cosines = np.einsum(
                        "ij,ij->i",
                        member_vectors[member_idx[chunk]],
                        query_vectors[query_idx[chunk]],
                    )
                    linked[member_idx[chunk], query_idx[chunk]] = (
                        cosines >= self.threshold
                    )
        member_idx, query_idx = np.divmod(np.flatnonzero(linked), len(queries))
        nodes = pa.concat_tables(side.select(["node", "copies"]) for side in sides)
        return summarize_links(nodes, member_idx, len(members) + query_idx)

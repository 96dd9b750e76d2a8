"""Blocks of the document by n-gram incidence matrix, and products between them.

An n-gram is a 64-bit hash. For frequency counting it is truncated to a column block and a 32-bit code. Collisions can
only overestimate an n-gram's frequency, so no pair is missed; overlaps always use the full hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tickloom.llm.kernels.arrays import summarize_links

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CODE_BITS = 32
_CHUNK_COLUMNS = 1024


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles of `width` words. A shorter text is one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    grams = hashes[: len(words) - width + 1].copy()
    for offset in range(1, width):
        grams *= _ROLLING_HASH_MULTIPLIER
        grams += hashes[offset : offset + len(grams)]
    grams.sort()
    return grams[np.append(True, grams[1:] != grams[:-1])]


def _iter_column_chunks(rows: np.ndarray, columns: np.ndarray, num_columns: int):
    """Yield the non-empty row indices and their dense submatrix for each chunk of the first `num_columns` columns."""
    order = np.argsort(columns)
    rows, columns = rows[order], columns[order]
    for start in range(0, num_columns, _CHUNK_COLUMNS):
        stop = min(start + _CHUNK_COLUMNS, num_columns)
        entries = slice(*np.searchsorted(columns, [start, stop]))
        nonempty_rows, row_index = np.unique(rows[entries], return_inverse=True)
        dense = np.zeros((len(nonempty_rows), stop - start), np.float32)
        dense[row_index, columns[entries] - start] = 1
        yield nonempty_rows, dense


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as a chunked product of the left and transposed right incidence matrices.

    Only columns present on both sides are multiplied. They are sorted by a row that contains them, so that each chunk
    touches few rows.
    """
    left_rows, right_rows = (
        np.repeat(np.arange(len(side)), list(map(len, side))) for side in (left, right)
    )
    grams, columns = np.unique(np.concatenate(left + right), return_inverse=True)
    left_columns, right_columns = np.split(columns, [len(left_rows)])
    sort_key = np.full(len(grams), len(left))
    sort_key[left_columns] = left_rows
    sort_key[np.bincount(right_columns, minlength=len(grams)) == 0] = len(left)
    rank = np.empty_like(sort_key)
    rank[np.argsort(sort_key)] = np.arange(len(grams))
    num_shared = np.count_nonzero(sort_key < len(left))

    counts = np.zeros((len(left), len(right)), np.int64)
    chunks = _iter_column_chunks(
        left_rows, rank[left_columns], num_shared
    ), _iter_column_chunks(right_rows, rank[right_columns], num_shared)
    for (rows, block), (other_rows, other_block) in zip(*chunks, strict=True):
        counts[np.ix_(rows, other_rows)] += (block @ other_block.T).astype(np.int64)
    return counts


@dataclass(frozen=True)
class IncidenceMatrix:
    """The matrix of `width`-word shingles, partitioned `blocks` by `blocks`, with similarity threshold `percent`."""

    width: int
    percent: int
    blocks: int

    def _sets(self, rows: pa.Table) -> list[np.ndarray]:
        return [hash_shingles(text.as_py(), self.width) for text in rows["text"]]

    def _columns(self, sets: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(sets) % np.uint64(self.blocks << _CODE_BITS)

    @staticmethod
    def _documents(rows: pa.Table) -> pa.Table:
        documents = rows.group_by("id", use_threads=False).aggregate(
            [("text", "max"), ("text", "count")]
        )
        return documents.rename_columns(
            {"text_max": "text", "text_count": "n_rows"}
        ).sort_by("id")

    def count_columns(self, rows: pa.Table) -> pa.Table:
        """Return a row block's column sums, one row per column block. Sums are only for ranking, so are capped at 255."""
        columns, counts = np.unique(
            self._columns(self._sets(self._documents(rows))), return_counts=True
        )
        column_blocks, starts = np.unique(
            (columns >> _CODE_BITS).astype(np.int64), return_index=True
        )
        payloads = {
            "codes": columns.astype(np.uint32),
            "counts": np.minimum(counts, 255).astype(np.uint8),
        }
        return pa.table(
            {
                "sender": np.full(len(column_blocks), rows["block"][0].as_py()),
                "column_block": column_blocks,
            }
            | {
                name: pa.array(
                    [part.tobytes() for part in np.split(values, starts)[1:]],
                    pa.binary(),
                )
                for name, values in payloads.items()
            }
        )

    def grade_columns(self, column_sums: pa.Table) -> pa.Table:
        """Return a one-byte grade per column for each `sender` row block: its log frequency, or 0 if it occurs once."""
        codes = [
            np.frombuffer(part, np.uint32) for part in column_sums["codes"].to_pylist()
        ]
        _, column_index = np.unique(np.concatenate(codes), return_inverse=True)
        totals = np.bincount(
            column_index,
            np.frombuffer(b"".join(column_sums["counts"].to_pylist()), np.uint8),
        )
        grades = np.ceil(4 * np.log2(totals)).astype(np.uint8)[column_index]
        payloads = [
            part.tobytes()
            for part in np.split(grades, np.cumsum(list(map(len, codes)))[:-1])
        ]
        return column_sums.select(["sender", "column_block"]).append_column(
            "grades", pa.array(payloads, pa.binary())
        )

    def profile_rows(self, rows: pa.Table, column_grades: pa.Table) -> pa.Table:
        """Return each document's size and, if it shares enough n-grams to match, its fingerprint, prefix and text.

        Prefix filtering: a set of size n needs an overlap of at least `percent` of n. With n-grams sorted rarest first,
        two matching sets must share one before fewer than that many remain in either; that is the prefix. Only the first
        occurrence of a set in the block gets a prefix and a text.
        """
        documents = self._documents(rows)
        sets = self._sets(documents)
        sizes = np.array(list(map(len, sets)))
        _, column_index = np.unique(self._columns(sets), return_inverse=True)
        all_grades = np.frombuffer(
            b"".join(column_grades.sort_by("column_block")["grades"].to_pylist()),
            np.uint8,
        )[column_index]

        fingerprints, prefixes, texts = ([None] * len(sets) for _ in range(3))
        seen = set()
        for row, (grams, grades) in enumerate(
            zip(sets, np.split(all_grades, np.cumsum(sizes)[:-1]), strict=True)
        ):
            min_overlap = -(-self.percent * len(grams) // 100)
            num_shared = np.count_nonzero(grades)
            if not 0 < min_overlap <= num_shared:
                continue
            fingerprints[row] = xxhash.xxh3_128_digest(grams)
            if fingerprints[row] not in seen:
                seen.add(fingerprints[row])
                rarest_first = grams[np.argsort(grades, kind="stable")]
                prefixes[row] = rarest_first[
                    len(grams) - num_shared : len(grams) - min_overlap + 1
                ].view(np.int64)
                texts[row] = documents["text"][row].as_py()
        return pa.table(
            {
                "id": documents["id"],
                "n_rows": documents["n_rows"],
                "size": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "text": pa.array(texts, pa.binary()),
            }
        )

    def core_nodes(self, rows: pa.Table) -> pa.Table:
        """Return nodes within half the maximum distance of the majority-vote set of the voters (rows with a null node).

        Jaccard distance is a metric, so any two such nodes match. The result is empty if there are no voters.
        """
        voters = rows.filter(rows["node"].is_null())
        nodes = rows.filter(rows["node"].is_valid())
        if not len(voters):
            return voters.select(["node"])
        grams, votes = np.unique(np.concatenate(self._sets(voters)), return_counts=True)
        consensus = grams[2 * votes > len(voters)]
        core_mask = []
        for node_grams in self._sets(nodes):
            overlap = len(np.intersect1d(node_grams, consensus, assume_unique=True))
            core_mask.append(
                200 * overlap
                >= (100 + self.percent) * (len(node_grams) + len(consensus) - overlap)
            )
        return nodes.select(["node"]).filter(pa.array(core_mask, pa.bool_()))

    def link_tile(self, nodes: pa.Table) -> pa.Table:
        """Summarize the links between a tile's `left` and `right` panels, which may be the same panel."""
        sets = self._sets(nodes)
        sizes = np.array(list(map(len, sets)))
        panel = nodes["panel"].to_numpy()
        left, right = (
            np.flatnonzero(panel == nodes[side][0].as_py())
            for side in ("left", "right")
        )
        overlaps = overlap_counts(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        linked = (100 + self.percent) * overlaps >= self.percent * np.add.outer(
            sizes[left], sizes[right]
        )
        src, dst = np.nonzero(np.triu(linked, 1) if left[0] == right[0] else linked)
        return summarize_links(nodes, left[src], right[dst])

"""Near-duplicate embedding detection using inverted lists and product quantization (IVF-PQ).

Identical vectors are deduplicated into one node. Each node is assigned to the list of its nearest coarse centroid,
with a PQ code of its residual, and probes the lists whose boundary is within half the maximum link distance, so every
linked pair is compared. Queries are compared with the list members' codes, and candidates are verified by exact cosine
similarity.

Small lists share a bucket (`shelf`), and large buckets are split into panels. A pair of panels forms a tile of bounded
size, which emits one row per node instead of one per pair. A tight cluster around a centroid is a clique and needs no
internal comparisons.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    desc,
    flatten,
    pmod,
    struct,
    xxhash64,
)

from tickloom.llm import links
from tickloom.llm.columns import bounded_sample, broadcast_model
from tickloom.llm.kernels.arrays import to_matrix
from tickloom.llm.kernels.quantizer import Quantizer
from tickloom.llm.vectors import filter_valid_vectors
from tickloom.plans.frames import broadcast_if_small, top_n_per_key
from tickloom.plans.scratch import Store, materialize, scratch_tables

_ENCODE_BATCH_SIZE = 512
_TRAINING_ROWS_PER_LIST = 8


@dataclass(frozen=True)
class _QuantizerIndex:
    """One quantizer per vector dimension. Dimensions too rare to appear in the sample fall back to exact comparison."""

    threshold: float
    trained: dict[int, Quantizer]

    def of(self, dim: pa.Scalar) -> Quantizer:
        return self.trained.get(dim.as_py()) or Quantizer.single_list(
            dim.as_py(), self.threshold
        )


def _train_index(
    nodes: DataFrame,
    threshold: float,
    recall: float,
    training_rows: int,
    panel_rows: int,
) -> _QuantizerIndex:
    sample = bounded_sample(nodes, col("node"), training_rows).toArrow().sort_by("draw")
    scale_factor = nodes.count() / max(len(sample), 1)
    quantizers = {}
    for dim in pc.unique(sample["dim"]).to_pylist():
        vectors = to_matrix(sample.filter(pc.field("dim") == dim)["vector"])
        estimated_rows = len(vectors) * scale_factor
        num_lists = min(
            math.sqrt(estimated_rows), len(vectors) / _TRAINING_ROWS_PER_LIST
        )
        quantizer = Quantizer.fit(vectors, math.ceil(num_lists), threshold, recall)
        quantizers[dim] = replace(
            quantizer,
            shelves=min(math.ceil(estimated_rows / panel_rows), len(quantizer.centres)),
        )
    return _QuantizerIndex(threshold, quantizers)


def _encode(nodes: DataFrame, index_bc: Broadcast) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in pc.unique(batch["dim"]):
                dim_batch = batch.filter(pc.equal(batch["dim"], dim))
                for start in range(0, len(dim_batch), _ENCODE_BATCH_SIZE):
                    yield index_bc.value.of(dim).encode(
                        dim_batch.slice(start, _ENCODE_BATCH_SIZE)
                    )

    added_fields = "home int, shelf int, core boolean, probes binary, shelves array<int>, codes array<tinyint>, error double"
    return nodes.mapInArrow(encode_batches, f"{nodes.schema.toDDL()}, {added_fields}")


def _build_panels(encoded_nodes: DataFrame, panel_rows: int, store: Store) -> DataFrame:
    """Split each bucket into panels. Return one row per panel, with its `nodes` and the buckets they probe (`shelves`)."""
    panel_counts = store(
        encoded_nodes.groupBy("dim", "shelf").agg(
            ceil(count("*") / panel_rows).alias("panels")
        )
    )
    joined_df = encoded_nodes.join(broadcast_if_small(panel_counts), ["dim", "shelf"])
    nodes = collect_list(
        struct("node", "copies", "vector", "home", "probes", "codes", "error")
    ).alias("nodes")
    probed_buckets = array_distinct(flatten(collect_list("shelves"))).alias("shelves")
    panel_id = pmod(xxhash64("node"), col("panels")).alias("panel")
    # Core vectors do not probe, so grouping them into separate panels avoids creating tiles between them.
    return store(
        joined_df.groupBy("dim", "shelf", "core", panel_id).agg(nodes, probed_buckets)
    )


def _scan_inverted_lists(
    encoded_nodes: DataFrame, index_bc: Broadcast, panel_rows: int, store: Store
) -> DataFrame:
    """Compare each panel with every panel that probes its bucket, and return the link summaries."""
    panels = _build_panels(encoded_nodes, panel_rows, store)
    member_panels = panels.select("dim", "shelf", col("nodes").alias("members"))
    query_panels = panels.select(
        col("dim").alias("visitor_dim"), "shelves", col("nodes").alias("visitors")
    )
    join_condition = (col("dim") == col("visitor_dim")) & array_contains(
        "shelves", col("shelf")
    )
    # With this hint, tasks re-read the stored panels. A shuffle would write every vector once per tile containing it.
    tiles = member_panels.join(
        query_panels.hint("shuffle_replicate_nl"), join_condition
    ).select("dim", "members", "visitors")

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, *sides in zip(*batch.columns, strict=True):
                tile = (pa.Table.from_struct_array(side.values) for side in sides)
                yield from index_bc.value.of(dim).link_tile(*tile).to_batches()

    return tiles.mapInArrow(link_tiles, links.LINK_SUMMARY_SCHEMA)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 1.0,
    training_rows: int = 32_768,
    panel_rows: int = 2048,
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold`, and mark one per connected component to keep.

    Returns one row per integer id: `n_links` (the number of directly linked vectors), `component_id` (the smallest id
    in the component) and `kept` (whether the row has that id). There are no false positives and, by default, no false
    negatives. For unclustered high-dimensional vectors this probes most lists, so the cost is quadratic in the row
    count. A `recall` below 1 probes fewer lists, and targets that recall for pairs right at the threshold. The index is
    trained on at most `training_rows` vectors and has up to an eighth as many lists. All rows are indexed. About
    `panel_rows` vectors are stored per row, so reduce it for very high-dimensional vectors; it does not affect the
    result.

    Vectors that are null, empty or zero, or have null or non-finite components, have no links. Vectors of different
    dimensions are never linked. Duplicate ids are deduplicated, keeping the greatest valid vector. Rows with a null id
    are dropped, other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall must be above 0 and at most 1")
    spark = embeddings.sparkSession
    ids = (
        embeddings.select(embeddings[id_col].cast("long").alias("id"))
        .dropna()
        .distinct()
    )
    vectors = top_n_per_key(
        filter_valid_vectors(embeddings, id_col, vector_col), ["id"], [desc("vector")]
    )
    fingerprint = array(xxhash64("vector"), xxhash64("dim", "vector"))

    with scratch_tables(spark, "embedding-dedup") as store:
        duplicate_groups = store(
            links.group_exact_duplicates(vectors.withColumn("fingerprint", fingerprint))
        )
        nodes = store(
            vectors.join(duplicate_groups.where(col("id") == col("node")), "id").drop(
                "id"
            )
        )
        index_bc = broadcast_model(
            spark, _train_index(nodes, threshold, recall, training_rows, panel_rows)
        )
        encoded_nodes = store(_encode(nodes, index_bc))
        cliques = links.summarize_cliques(
            encoded_nodes.where("core").withColumn("clique", array("dim", "home"))
        )
        summaries = store(
            _scan_inverted_lists(
                encoded_nodes, index_bc, panel_rows, store
            ).unionByName(cliques)
        )

        components = links.with_connected_components(ids, duplicate_groups, summaries)
        is_representative = (col("id") == col("component_id")).alias("kept")
        return materialize(
            components.select(
                col("id").alias(id_col), "n_links", "component_id", is_representative
            )
        )

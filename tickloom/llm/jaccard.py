"""Exact n-gram Jaccard self-join, as a blocked sparse product of the document by n-gram matrix with its transpose.

1. Row blocks shuffle partial column sums to column blocks and get back the global frequency of each of their n-grams.
   Counts are pre-aggregated, so a block emits each n-gram once, however many of its documents contain it.
2. A document's size determines its minimum required overlap. Documents that cannot reach it are pruned, identical sets
   are deduplicated into one node, and the rest get a prefix of rare n-grams. Any match must contain one of them.
3. Nodes that share a prefix n-gram are grouped into families, and families are split into panels of bounded size.
4. Only the tiles (pairs of panels) that share a prefix n-gram at compatible sizes are multiplied. A tile accumulates
   overlaps, filters out pairs below the minimum for their sizes, and emits one row per node rather than per pair.

The core of a large family is a clique by the triangle inequality, so its nodes need no pairwise comparison.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.kernels.adapters import make_cogroup_udf, make_group_udf
from tickloom.llm import links
from tickloom.llm.columns import PassthroughColumns, text_bytes
from tickloom.llm.kernels.incidence import IncidenceMatrix
from tickloom.plans.frames import broadcast_if_small, top_n_per_key, with_group_totals
from tickloom.plans.scratch import Store, materialize, scratch_tables

BLOCK_BYTES = 8 << 20
PANEL_ROWS = 1024
# A panel holds fewer documents if they have more shingles than this.
ROW_SHINGLES = 512
NUM_VOTERS = 15


def _build_document_profiles(texts: DataFrame, matrix: IncidenceMatrix) -> DataFrame:
    """Build one profile row per document. Both passes over the row blocks reuse the same shuffle."""
    partitioned = texts.withColumn(
        "block", pmod(xxhash64("id"), matrix.blocks)
    ).repartition(2 * matrix.blocks, "block")
    column_sums = partitioned.groupBy("block").applyInArrow(
        make_group_udf(matrix.count_columns),
        "sender long, column_block long, codes binary, counts binary",
    )
    column_grades = column_sums.groupBy("column_block").applyInArrow(
        make_group_udf(matrix.grade_columns),
        "sender long, column_block long, grades binary",
    )
    schema = "id long, n_rows long, size long, fingerprint binary, prefix array<long>, text binary"
    blocks = partitioned.groupBy("block").cogroup(column_grades.groupBy("sender"))
    return blocks.applyInArrow(make_cogroup_udf(matrix.profile_rows), schema)


def _find_shared_prefixes(
    profiles: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return postings for prefix n-grams shared by multiple nodes, with the minimum node hash for each n-gram."""
    nodes = profiles.join(duplicate_groups.where(col("id") == col("node")), "id")
    postings = nodes.select("node", "copies", "size", explode("prefix").alias("gram"))
    aggregations = {
        "holders": (F.sum, lit(1)),
        "first_holder": (F.min, xxhash64("node")),
    }
    return (
        with_group_totals(postings, ["gram"], "node", **aggregations)
        .where(col("holders") > 1)
        .drop("holders")
    )


def _assign_slots(nodes: DataFrame, keys: list[str], panel_rows: int) -> DataFrame:
    """Hash-partition each group's nodes into enough `slots` for each `slot` to fit in a panel."""
    with_load = with_group_totals(
        nodes, keys, "node", load=(F.sum, greatest("size", lit(ROW_SHINGLES)))
    )
    num_slots = ceil(col("load") / (panel_rows * ROW_SHINGLES))
    return with_load.withColumns(
        {"slots": num_slots, "slot": pmod(xxhash64("node"), num_slots)}
    ).drop("load")


def _find_core_nodes(
    families: DataFrame, texts: DataFrame, matrix: IncidenceMatrix
) -> DataFrame:
    """Return the core nodes of families that span multiple slots.

    Every slot is compared with the same small sample (the voters), drawn from the first slot to bound task input size.
    """
    large_families = families.where(col("slots") > 1).join(texts, "node")
    voters = top_n_per_key(
        large_families.where(col("slot") == 0),
        ["family"],
        [xxhash64("node")],
        NUM_VOTERS,
    )
    slot_voters = voters.select(
        "family", explode(sequence(lit(0), col("slots") - 1)).alias("slot"), "text"
    )
    rows = large_families.select("family", "slot", "text", "node").unionByName(
        slot_voters, allowMissingColumns=True
    )
    return rows.groupBy("family", "slot").applyInArrow(
        make_group_udf(matrix.core_nodes), "node long"
    )


def _assign_panels(
    postings: DataFrame,
    texts: DataFrame,
    matrix: IncidenceMatrix,
    panel_rows: int,
    store: Store,
) -> DataFrame:
    """Assign a `panel` to every candidate node, and a `clique` to core nodes."""
    nodes = postings.groupBy("node", "copies", "size").agg(
        F.min("first_holder").alias("family")
    )
    families = store(_assign_slots(nodes, ["family"], panel_rows))
    core_nodes = _find_core_nodes(families, texts, matrix).withColumn("core", lit(True))
    with_core_flag = store(
        families.join(core_nodes, "node", "left").fillna({"core": False})
    )
    with_slots = _assign_slots(with_core_flag, ["family", "core"], panel_rows)
    panel = xxhash64("family", "core", "slot")
    clique = when(col("core"), col("family"))
    return with_slots.select(
        "node", "copies", panel.alias("panel"), clique.alias("clique")
    )


def _tiles(
    postings: DataFrame, panels: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return the candidate (`left`, `right`) panel pairs that may contain a link.

    The self-join is at `party` level: a whole clique, or else a single panel. Panels of one clique are never paired.
    """
    panel_stats = store(
        postings.join(panels, "node")
        .groupBy("gram", "panel", coalesce("clique", "panel").alias("party"))
        .agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            count("*").alias("holders"),
        )
    )
    needs_self_join = (col("party") == col("panel")) & (col("holders") > 1)
    parties = panel_stats.select("gram", "party").distinct()
    pairs = (
        parties.toDF("gram", "left")
        .join(parties.toDF("gram", "right"), "gram")
        .where("left < right")
    )
    for side in "left", "right":
        side_stats = panel_stats.select(
            "gram",
            col("party").alias(side),
            struct("panel", "smallest", "largest").alias(side[0]),
        )
        pairs = pairs.join(side_stats, ["gram", side])

    def passes_size_filter(side: str, other: str) -> Column:
        return 100 * col(f"{side}.largest") >= percent * col(f"{other}.smallest")

    cross_pairs = pairs.where(
        passes_size_filter("l", "r") & passes_size_filter("r", "l")
    )
    self_pairs = panel_stats.where(needs_self_join).selectExpr(
        "panel AS left", "panel AS right"
    )
    return (
        cross_pairs.selectExpr("l.panel AS left", "r.panel AS right")
        .union(self_pairs)
        .distinct()
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    panel_rows: int = PANEL_ROWS,
) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of at least `percent` / 100.

    Text is split on ASCII whitespace, with A to Z lowercased. A text of fewer than `width` words is one
    shingle. Returns one row per integer id: `n_shingles`, `component_id` (the smallest id in its connected component),
    `n_links` (other documents linked directly) and `n_rows` (input rows with that id). `panel_rows` controls task size
    and does not affect the result.

    Null and blank texts never match, long texts are not truncated, and the threshold is inclusive. Rows with the same
    id are treated as one document, using the lexicographically greatest text. Rows with a null id are dropped, other
    columns are ignored, and empty input gives an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1 and percent from 1 to 100")
    spark = docs.sparkSession
    rows = docs.select(
        docs[id_col].cast("long").alias("id"), text_bytes(docs[text_col]).alias("text")
    ).dropna()
    # Add a per-row overhead, since even an empty text takes up space in a block.
    total_bytes = rows.agg(F.sum(length("text") + 128)).first()[0] or 0
    matrix = IncidenceMatrix(
        width,
        percent,
        max(
            math.ceil(total_bytes / BLOCK_BYTES), spark.sparkContext.defaultParallelism
        ),
    )

    with scratch_tables(spark, "jaccard") as store:
        profiles = store(_build_document_profiles(rows, matrix))
        texts = profiles.select(col("id").alias("node"), "text").dropna()
        duplicate_groups = store(links.group_exact_duplicates(profiles))
        postings = store(_find_shared_prefixes(profiles, duplicate_groups))
        panels = store(_assign_panels(postings, texts, matrix, panel_rows, store))

        sides = explode(array_distinct(array("left", "right")))
        tile_panels = _tiles(postings, panels, percent, store).withColumn(
            "panel", sides
        )
        tile_nodes = panels.join(texts, "node").join(tile_panels, "panel")
        tile_links = tile_nodes.groupBy("left", "right").applyInArrow(
            make_group_udf(matrix.link_tile), links.LINK_SUMMARY_SCHEMA
        )
        summaries = store(tile_links.unionByName(links.summarize_cliques(panels)))

        components = links.with_connected_components(
            profiles.select("id", "size", "n_rows"), duplicate_groups, summaries
        )
        columns = (
            col("id").alias(id_col),
            col("size").alias("n_shingles"),
            "component_id",
            "n_links",
            "n_rows",
        )
        return materialize(components.select(*columns))


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each connected component from `jaccard_join`, with all its columns.

    Rows with the same id are deduplicated to one with the lexicographically greatest text. Rows with a null id or no
    words belong to no component and are kept.
    """
    components = jaccard_join(
        docs, width, percent, id_col=id_col, text_col=text_col
    ).withColumnRenamed(id_col, "id")
    passthrough = PassthroughColumns(docs, id=docs[id_col], text=docs[text_col])
    is_canonical = col("id") == col("component_id")
    has_duplicate_id = col("n_rows") > 1
    deduped = passthrough.rows.join(
        broadcast_if_small(
            components.where(~is_canonical | has_duplicate_id).select("id")
        ),
        "id",
        "left_anti",
    )
    duplicate_ids = components.where(is_canonical & has_duplicate_id).select("id")
    if not duplicate_ids.isEmpty():
        deduped = deduped.unionByName(
            top_n_per_key(
                passthrough.rows.join(duplicate_ids, "id", "left_semi"),
                ["id"],
                [desc("text")],
            )
        )
    return passthrough.restore(deduped)

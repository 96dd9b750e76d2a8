"""Synthetic text, vectors and brute-force reference implementations for the corpus tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "an er th on re in ed nd ha at en es or nt ea ti to it st io le is ou ar as de rt ve".split()


def words(seed: object, n_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int = 60) -> str:
    return " ".join(words(seed, n_words)).capitalize() + "."


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses, each set to the literal "mine"."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the DataFrame's first column, which must be unique.

    Values are scalars for a single column and tuples for multiple columns.
    """
    rows = [tuple(row) for row in df.select(df.columns[0], *columns).collect()]
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def compute_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its component id (the smallest reachable id) and its degree."""
    component = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    degree = Counter(node for edge in edges for node in edge)
    return {node: (component[node], degree[node]) for node in component}


def run_sql_on_documents(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the documents in `data_dir`.

    DuckDB has no CRC-32 function, so the `held_out` flag for fold 1 is precomputed.
    """
    table = pq.read_table(data_dir / "documents.parquet")
    held_out = [
        crc32(str(doc_id).encode()) % 5 == 1 for doc_id in table["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register(
            "documents", table.append_column("held_out", pa.array(held_out))
        )
        return connection.sql(sql).to_arrow_table()

"""Column expressions and DataFrame helpers shared by the corpus operators."""

import os
import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    split,
    xxhash64,
)

from tickloom.plans.frames import alias_columns


def get_tokenizer_path(filename: str) -> str:
    """Return the driver-local path of a vocabulary file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def text_bytes(text: Column) -> Column:
    """Cast text to binary, treating null as empty. Unlike strings, binary values can pass invalid UTF-8 to Python."""
    return null_to_empty(text).cast("binary")


def split_at_spaces(text: Column) -> Column:
    """Split on spaces and drop empty tokens. Replacing separators with spaces first is far cheaper than a word regex."""
    return array_remove(split(text, " "), "")


def assign_fold(identifier: Column, num_folds: int = 5) -> Column:
    """Deterministically assign each id to a fold, for holding rows out of training."""
    return crc32(identifier.cast("string").cast("binary")) % num_folds


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, chunk_size: int = 256
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on up to `chunk_size` rows at a time and yields each result immediately."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield func(batch.slice(start, chunk_size))

    return arrow_udf(apply_in_chunks, result_type)


class _PickleByValue:
    """A wrapper that unpickles as the wrapped object, including its class definitions."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package by value. Spark would only reference its class, which executors may lack."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def bounded_sample(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """Sample one row for each of the `limit` keys with the smallest hashes, adding the hash as `draw`.

    The cutoff is computed from the hashes alone, so only sampled rows are shuffled in full, and the sample does not
    depend on partitioning.
    """
    hashed_df = df.withColumn("draw", xxhash64(key))
    cutoff = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    return hashed_df.where(col("draw") <= lit(cutoff)).dropDuplicates(["draw"])


class PassthroughColumns:
    """Passes the caller's columns through an operator under temporary aliases, avoiding clashes with internal columns."""

    def __init__(self, df: DataFrame, without: str | None = None, **inputs: Column):
        aliases = [f"_carried_{idx}" for idx in range(len(df.columns))]
        self.names = {
            alias: name
            for alias, name in zip(aliases, df.columns, strict=True)
            if name != without
        }
        self.rows = (
            df.select("*", *alias_columns(inputs))
            .toDF(*aliases, *inputs)
            .select(*self.names, *inputs)
        )

    def column(self, name: str) -> Column:
        """Look up a passthrough column by its original name, ignoring case."""
        return col(
            {original.lower(): alias for alias, original in self.names.items()}[
                name.lower()
            ]
        )

    def restore(self, df: DataFrame, /, **outputs: Column) -> DataFrame:
        """Restore the caller's columns and append the outputs. An output replaces a column of the same name in place."""
        pending = {name.lower(): (name, column) for name, column in outputs.items()}
        restored = [
            pending.pop(name.lower(), (name, col(alias)))
            for alias, name in self.names.items()
        ]
        names, columns = zip(*restored, *pending.values(), strict=True)
        # Rename last, or an output could resolve to one of the caller's columns as a lateral column alias.
        return df.select(*columns).toDF(*names)

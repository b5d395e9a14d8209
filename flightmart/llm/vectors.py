"""Helpers for vector DataFrames (``vec_id``, ``embedding``) and their conversion to NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from flightmart.llm.arrays import lengths_to_bounds, to_lists


def max_abs_component() -> Column:
    """Return the maximum absolute value in ``embedding``: 0 if empty, NaN if it contains NaN."""
    return greatest(array_max("embedding"), -array_min("embedding"), lit(0.0))


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and only finite components, casting the components to double."""
    vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", isnotnull) & (max_abs_component() < float("inf"))
    return vectors.filter(col("vec_id").isNotNull() & is_finite)


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically largest vector for each id."""
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension, which is at least 1."""
    n_rows, dimension = vectors.agg(count("*"), F.max(size("embedding"))).first()
    return n_rows, dimension or 1


def hash_bucket_by_id(n_buckets: int) -> Column:
    """Hash ``vec_id`` into ``n_buckets`` roughly equal buckets, spreading out duplicate vectors."""
    return pmod(xxhash64("vec_id", lit(n_buckets)), lit(n_buckets)).cast("int")


def explode_range(n: Column | int) -> Column:
    """Generate one row for each integer from 0 to ``n`` - 1."""
    return explode(sequence(lit(0), lit(n - 1)))


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert each vector to a matrix row of doubles, truncated or zero-padded to ``dimension``."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = embeddings.flatten()
    return matrix[:, :dimension]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    return to_lists(matrix.ravel(), lengths_to_bounds(np.full(*matrix.shape)))

"""Filter documents by the keys an operator has flagged, shuffling almost none of the other rows.

A document's key combines its ``doc_id`` with a hash of its text, to distinguish rows with a null or
duplicate id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from flightmart.operators.bloom import bloom_join
from flightmart.sources.scratch import materialize


def document_key() -> Column:
    """Build a document's composite join key. Only duplicate rows share a key."""
    text_hash = xxhash64("text").alias("text_hash")
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash)


def filter_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep documents whose key is in ``keys``, a single column of ``document_key`` values."""
    return _join_on_keys(documents, keys, "left_semi")


def exclude_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose key is in ``keys``, a single column of ``document_key`` values."""
    return _join_on_keys(documents, keys, "left_anti")


def _join_on_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return bloom_join(
        documents, document_key(), materialize(keys.toDF("key").distinct()), how
    )

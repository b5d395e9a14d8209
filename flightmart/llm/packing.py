"""Pack documents into training sequences so that similar documents are adjacent.

A hash-based random projection maps each document's token counts to a cell in a low-dimensional
grid. Documents are range-sorted by the Hilbert key of that cell, and the resulting token stream is
split into fixed-length sequences. Only the last sequence can need padding.

Texts are tokenized once. The sort shuffles only keys and lengths. Tokens are shuffled at most once,
by row id, so duplicate documents are spread across all tasks and do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from flightmart.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    bounds_to_row_indices,
    reduce_rows,
    to_binary,
)
from flightmart.llm.fitting import sigmoid
from flightmart.llm.hilbert import KEY_BITS, hilbert_keys
from flightmart.llm.text import BATCH_BYTES, map_text_rows, batch_slices
from flightmart.llm.tokens import shared_encoder
from flightmart.operators.ordered import OrderedGroups, total
from flightmart.sources.scratch import materialize

MAX_AXIS_BITS = 16
# Bytes of token ids to project per chunk; projection needs about 30 times that much memory.
PROJECTED_BYTES = 2**18
# With this slope the logistic function approximates the standard normal CDF.
NORMAL_SLOPE = 1.702


@dataclass(frozen=True)
class Packing:
    """Documents split into ``pieces`` that fill sequences of ``sequence_length`` tokens.

    Each piece holds ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens and the Hilbert key ``curve_key``. The piece begins at ``offset`` in
    sequence ``sequence_id``. Its ``ids`` are the raw bytes of an ``id_type`` array.
    """

    pieces: DataFrame
    sequence_length: int
    id_type: np.dtype

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids`` for each ``sequence_id``.

        ``doc_ids`` and ``offsets`` have one entry per piece. The ids are padded to
        ``sequence_length`` unless the token count is a power of two.
        """
        grouped = self.pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        )
        ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        is_power_of_two = bit_count("n_tokens") == 1
        padded_length = when(is_power_of_two, col("n_tokens")).otherwise(
            self.sequence_length
        )
        padding = lit(np.array(pad_id, self.id_type).tobytes())
        return grouped.select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            rpad(
                ids, (padded_length * self.id_type.itemsize).cast("int"), padding
            ).alias("ids"),
        )


def pack_along_curve(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 6,
) -> Packing:
    """Tokenize each row's full ``text``, append ``end_id`` and pack in Hilbert curve order.

    Every token belongs to exactly one piece. A null or empty text yields only ``end_id``. Documents
    in the same cell are ordered by ``doc_id``, nulls first, and duplicate rows are all packed.
    Other columns are ignored. The result does not depend on how ``documents`` is partitioned, and
    an empty table gives no pieces.
    """
    if sequence_length < 1 or not 1 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"need a positive sequence length and 1 to {KEY_BITS} dimensions"
        )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = shared_encoder(definition)
    if not 0 <= end_id < encoder.n_ids:
        raise ValueError(f"the tokenizer has no id {end_id}")
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    tokenized = map_text_rows(
        documents.select(col("doc_id").cast("long"), "text"),
        partial(_tokenize, broadcast_definition, end_id, dimensions),
        "doc_id long, curve_key long, doc_tokens long, ids binary",
        2 * BATCH_BYTES,
    )
    tokenized = materialize(tokenized.withColumn("row", monotonically_increasing_id()))

    lengths = tokenized.drop("ids")
    curve_order = OrderedGroups(lengths, by=[], order=["curve_key", "doc_id", "row"])
    positions = curve_order.before(lengths, position=total(col("doc_tokens"))).select(
        "row", "position"
    )
    with_positions = tokenized.join(materialize(positions), "row")
    return Packing(
        _split_at_sequence_boundaries(
            with_positions, sequence_length, encoder.id_type.itemsize
        ),
        sequence_length,
        encoder.id_type,
    )


def curve_keys(
    ids: np.ndarray, bounds: np.ndarray, n_ids: int, dimensions: int
) -> np.ndarray:
    """Compute the Hilbert key of each document in a ragged array of token ids.

    A document's vector holds the square roots of its relative token frequencies, so it has unit
    length. Each random sign projection is then approximately standard normal, and is mapped to a
    roughly uniform coordinate on one axis.
    """
    pairs, counts = np.unique(
        bounds_to_row_indices(bounds) << 32 | ids, return_counts=True
    )
    pair_bounds = np.searchsorted(pairs >> 32, np.arange(len(bounds)))
    tokens = pairs & 2**32 - 1
    weights = np.sqrt(counts)
    projections = [
        reduce_rows(signs[tokens] * weights, pair_bounds)
        for signs in _projection_signs(n_ids, dimensions)
    ]
    points = (
        np.column_stack(projections) / np.sqrt(np.maximum(np.diff(bounds), 1))[:, None]
    )
    bits = min(KEY_BITS // dimensions, MAX_AXIS_BITS)
    cells = (sigmoid(NORMAL_SLOPE * points) * 2**bits).astype(np.int64)
    return hilbert_keys(np.minimum(cells, 2**bits - 1), bits)


@cache
def _projection_signs(n_ids: int, dimensions: int) -> np.ndarray:
    """Return -1 or 1 for each dimension and token id, taken from one bit of the id's hash."""
    hashes = mix64(np.arange(n_ids, dtype=np.uint64) + GOLDEN_GAMMA)
    return np.array([(hashes >> bit & 1) * 2.0 - 1.0 for bit in range(dimensions)])


def _tokenize(
    definition: Broadcast,
    end_id: int,
    dimensions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoder = shared_encoder(definition.value)
        ids, bounds = encoder.encode(batch["text"])
        encoded, ids_with_eos = to_binary(ids, bounds), np.insert(
            ids, bounds[1:], end_id
        )
        keys = [
            curve_keys(
                *from_binary(encoded[chunk], ids.dtype), encoder.n_ids, dimensions
            )
            for chunk in batch_slices(encoded, PROJECTED_BYTES)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": np.concatenate(keys),
                "doc_tokens": np.diff(bounds) + 1,
                "ids": to_binary(ids_with_eos, bounds + np.arange(len(bounds))),
            }
        )


def _split_at_sequence_boundaries(
    documents: DataFrame, sequence_length: int, id_bytes: int
) -> DataFrame:
    """Split documents at sequence boundaries, given their ``position`` in the token stream."""
    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    int_divide = partial(call_function, "div")
    sequence_ids = sequence(
        *(int_divide(pos, lit(sequence_length)) for pos in (doc_start, doc_end - 1))
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    start = piece_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - piece_start
    ids = substring(
        "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
    )
    return documents.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        "curve_key",
        ids.alias("ids"),
    )

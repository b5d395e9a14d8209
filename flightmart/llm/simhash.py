"""Near-duplicate clustering by exact, tiled comparison of SimHash fingerprints (Charikar, 2002).

If two fingerprints are within Hamming distance ``radius``, their popcounts differ by at most
``radius``. The same bound holds for the L1 distance between the popcounts of their halves, thirds
and so on. Distinct fingerprints are therefore partitioned into tiles by these popcounts. Tile pairs
that exceed the bound are pruned, and the rest are compared exhaustively with XOR and popcount.

Larger inputs use more bit ranges, so each fingerprint is compared against only a few tiles.
Fingerprints are deduplicated before tiling, and each tile pair emits only a spanning forest of its
edges, so a group of duplicates is never expanded into all of its pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from flightmart.llm.rows import document_key, filter_by_keys, exclude_by_keys
from flightmart.llm.text import map_texts
from flightmart.operators.components import connected_components, merge_edges
from flightmart.operators.joins import join_skewed
from flightmart.sources.scratch import materialize
from flightmart.sources.shipping import ship_package

HASH_SEED = 42
MAX_PARTS = 16
# More bit ranges give each tile more neighbours; stop adding ranges before exceeding this limit.
MAX_NEIGHBOURS = 1000
TILE_ROWS = 4096
COMPARISONS_PER_STEP = 2**16


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    A shingle is ``shingle_words`` words, split on ASCII whitespace, with A-Z lowercased, joined by
    spaces. Shorter texts form a single shingle. Null texts and texts with no words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest id in the row's connected component, including its own, and is null only if every
    id in the component is null. Other columns are ignored, and ``tile_rows`` does not affect the
    result. Empty input returns no rows.
    """
    members = _members(documents, shingle_words, radius, tile_rows)
    component_ids = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labelled = join_skewed(members, materialize(component_ids), "group")
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last. If several rows share the selected id and text, an arbitrary one of them is
    kept.
    """
    members = _members(documents, shingle_words, radius, tile_rows)
    key_counts = materialize(members.groupBy("group", "key").count())
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical_key = F.min(sort_key)["key"].alias("winner")
    n_rows = F.sum("count").alias("n")
    groups = key_counts.groupBy("group").agg(canonical_key, n_rows)
    duplicates = join_skewed(
        key_counts, materialize(groups.filter(col("n") > 1)), "group"
    )
    is_canonical = col("key") == col("winner")
    is_repeated = col("count") > 1
    excluded = materialize(
        duplicates.filter(~is_canonical | is_repeated).select("key", "winner")
    )
    unique_docs = exclude_by_keys(documents, excluded.select("key"))
    repeated_canonical_keys = excluded.filter(is_canonical).select("key")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    tied_rows = filter_by_keys(documents, repeated_canonical_keys).groupBy(
        document_key()
    )
    return unique_docs.union(
        tied_rows.agg(first(struct("*")).alias("row")).select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = 2, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each component of the ``fingerprint`` similarity graph."""
    if not 0 <= radius <= 64:
        raise ValueError("the radius must be 0 to 64 bits")
    ship_package(fingerprints.sparkSession)
    deduplicated = materialize(fingerprints.select("fingerprint").distinct())
    bit_ranges = _choose_bit_ranges(deduplicated.count(), radius, tile_rows)
    # A cell id encodes one popcount per digit. The base leaves room for offsets past either end.
    base = max(end - start for start, end in bit_ranges) + radius + 1
    cell = sum(
        _popcount(start, end).cast("long") * base**digit
        for digit, (start, end) in enumerate(bit_ranges)
    )
    tiles = materialize(
        _partition_into_tiles(deduplicated.withColumn("cell", cell), tile_rows)
    )

    offsets = sorted(
        d for d in _neighbour_cell_offsets(len(bit_ranges), radius, base) if d >= 0
    )
    left, right = (tiles.toDF(f"cell_{side}", f"tile_{side}", side) for side in "ab")
    probes = left.drop("a").withColumn(
        "step", explode(lit(np.array(offsets, np.int64)))
    )
    pairs = (
        probes.withColumn("cell_b", col("cell_a") + col("step"))
        .join(right.drop("b"), "cell_b")
        .filter((col("step") > 0) | (col("tile_a") <= col("tile_b")))
        .join(left.hint("merge"), ["cell_a", "tile_a"])
        .join(right.hint("merge"), ["cell_b", "tile_b"])
    )
    return pairs.select("a", "b").mapInArrow(
        partial(_compare_tiles, radius), "a long, b long"
    )


def _members(
    documents: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Materialize each row's ``key``, ``fingerprint`` and ``group`` (its root fingerprint)."""
    fingerprints = documents.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    groups = connected_components(
        find_near_duplicate_edges(fingerprints, radius, tile_rows)
    )
    members = join_skewed(
        fingerprints, groups.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    return materialize(members.withColumn("group", coalesce("group", "fingerprint")))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in zip(bits, texts.cast(pa.large_binary()).to_pylist(), strict=True):
        words = text.lower().split()
        shifted_words = (
            words[offset:] for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        votes = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        row[:] = (
            votes.sum(axis=0, dtype=np.min_scalar_type(len(hashes))) > len(hashes) // 2
        )
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _choose_bit_ranges(
    n_fingerprints: int, radius: int, tile_rows: int
) -> list[tuple[int, int]]:
    """Choose the fewest bit ranges for which the largest cell is expected to fit in one tile."""
    for n_ranges in range(1, MAX_PARTS + 1):
        bit_ranges = list(pairwise(64 * i // n_ranges for i in range(n_ranges + 1)))
        widths = [end - start for start, end in bit_ranges]
        max_size = n_fingerprints * prod(
            comb(width, width // 2) / 2**width for width in widths
        )
        next_neighbours = sum(
            2**k * comb(n_ranges + 1, k) * comb(radius, k) for k in range(radius + 1)
        )
        if max_size <= tile_rows or next_neighbours > MAX_NEIGHBOURS:
            break
    return bit_ranges


def _popcount(start: int, end: int) -> Column:
    """Count the fingerprint's set bits in the range ``[start, end)``."""
    left_aligned = shiftleft("fingerprint", 64 - end)
    return bit_count(shiftrightunsigned(left_aligned, 64 - (end - start)))


def _neighbour_cell_offsets(n_ranges: int, radius: int, base: int) -> set[int]:
    """Return the id offsets between cells whose popcounts are within L1 distance ``radius``."""
    if not n_ranges:
        return {0}
    return {
        prefix * base + delta
        for delta in range(-radius, radius + 1)
        for prefix in _neighbour_cell_offsets(n_ranges - 1, radius - abs(delta), base)
    }


def _partition_into_tiles(fingerprints: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each ``cell`` into tiles with a target size of ``tile_rows`` fingerprints."""
    oversized = fingerprints.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("n_tiles")
    )
    oversized = materialize(oversized.filter(col("n_tiles") > 1))
    tile = pmod(xxhash64("fingerprint"), coalesce("n_tiles", lit(1))).alias("tile")
    joined = join_skewed(fingerprints, oversized, "cell", "left")
    return joined.groupBy("cell", tile).agg(
        collect_list("fingerprint").alias("fingerprints")
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for left, right in zip(batch["a"], batch["b"], strict=True):
            edges = _find_tile_edges(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if edges.size:
                forests.append(np.stack(merge_edges(*edges)))
        nodes, roots = merge_edges(*np.concatenate(forests, axis=1))
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _find_tile_edges(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return the endpoints of all near-duplicate edges between two tiles, excluding self-loops."""
    edges = [np.empty((2, 0), np.int64)]
    chunk_size = max(COMPARISONS_PER_STEP // len(right), 1)
    for start in range(0, len(left), chunk_size):
        diff_bits = (left[start : start + chunk_size, None] ^ right).view(np.uint64)
        hits = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        if len(hits):
            edges.append(
                np.stack([left[start + hits // len(right)], right[hits % len(right)]])
            )
    edges = np.concatenate(edges, axis=1)
    return edges[:, edges[0] != edges[1]]

"""Detect overlaps in passages shared by many benchmark items, such as a common instruction.

Joining documents to items on a common seed is quadratic, even if none of the candidate pairs
overlap. Instead, the tokens around each hit are rehashed under full masks: every combination of
window positions just large enough to count as an overlap. A hash match then implies an overlap, so
a single equi-join resolves all pairs. Windows are deduplicated before hashing.

Overlaps that contain a rare seed are found by the rare-seed search. A full mask is therefore only
applied where all of its seeds are common, and together the two searches cover every overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, collect_list, explode, xxhash64

from flightmart.llm.arrays import to_binary
from flightmart.llm.spaced_seeds import (
    SEEDS_PER_BATCH,
    SpacedSeeds,
    get_mask_offsets,
    compute_seeds,
)
from flightmart.operators.joins import join_skewed
from flightmart.sources.scratch import materialize

WINDOW_DDL = (
    "row long, start long, tokens binary, common binary, size long, is_whole boolean"
)
WINDOW_CONTENT = ("tokens", "common", "size", "is_whole")


@dataclass(frozen=True)
class OverlapGroups:
    """Within a ``group_id``, every ``row`` of ``documents`` overlaps every ``item`` of ``items``.

    ``first`` and ``last`` are the earliest and latest token offsets at which an overlap starts in
    the document. ``group_id`` is a hash of the items' tokens, so it is deterministic across runs.
    """

    documents: DataFrame
    items: DataFrame


class FullMasks:
    """All sets of matching positions that count as an overlap, and the seeds each set contains."""

    def __init__(self, seeds: SpacedSeeds):
        self.window = seeds.window
        self.needed = seeds.window - seeds.substitutions
        subsets = (
            {0, *rest} for rest in combinations(range(1, self.window), self.needed - 1)
        )
        self.positions = [
            *subsets,
            *(set(range(length)) for length in range(1, self.needed)),
        ]
        self.placements = [
            *(
                (mask, pos)
                for mask in seeds.masks
                for pos in range(self.window - len(mask) + 1)
            ),
            *((mask, 0) for mask in seeds.whole_masks.values()),
        ]

        def is_contained(mask: str, shift: int, positions: set[int]) -> bool:
            covered = {shift + offset for offset in get_mask_offsets(mask)}
            return covered <= positions if mask in seeds.masks else covered == positions

        self._within = [
            np.flatnonzero(
                [is_contained(*placement, positions) for placement in self.placements]
            )
            for positions in self.positions
        ]

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``tokens`` windows that contain ``common`` seeds, flagging where they occur."""
        for batch in batches:
            for row, tokens, common in zip(*batch.columns, strict=True):
                tokens = np.frombuffer(tokens.as_buffer(), np.uint64)
                for offset in range(0, len(tokens), SEEDS_PER_BATCH):
                    yield self._windows_from(
                        offset, row.as_py(), tokens, common.values.to_numpy()
                    )

    def hashes(
        self, of_items: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Hash each ``window`` under every full mask whose seeds are all common.

        Masks below the overlap threshold represent short items and only apply to an entire item.
        """
        for batch in batches:
            tokens = _binary_to_matrix(batch["tokens"], np.uint64, self.window)
            is_common = _binary_to_matrix(batch["common"], bool, len(self.placements))
            size = batch["size"].to_numpy()
            is_whole = np.array(batch["is_whole"])
            for positions, seed_indices in zip(
                self.positions, self._within, strict=True
            ):
                mask = "".join(
                    "01"[pos in positions] for pos in range(max(positions) + 1)
                )
                eligible = is_common[:, seed_indices].all(axis=1) & (size >= len(mask))
                if of_items and len(positions) < self.needed:
                    eligible &= is_whole & (size == len(mask))
                if eligible.any():
                    hashes = compute_seeds(tokens[eligible, : len(mask)].T, mask)[
                        0
                    ].view(np.int64)
                    windows = batch["window"].filter(eligible)
                    yield pa.record_batch({"window": windows, "hash": hashes})

    def _windows_from(
        self, offset: int, row_id: int, tokens: np.ndarray, common: np.ndarray
    ) -> pa.RecordBatch:
        n_starts = min(len(tokens) - offset, SEEDS_PER_BATCH)
        padded = np.pad(
            tokens[offset : offset + n_starts + self.window], (0, self.window)
        )
        masks = {mask for mask, _ in self.placements}
        is_common = {
            mask: _is_known_hash(compute_seeds(padded, mask), common) for mask in masks
        }
        hits = np.column_stack(
            [is_common[m][pos : pos + n_starts] for m, pos in self.placements]
        )
        starts = np.flatnonzero(hits.any(axis=1))
        size = np.minimum(len(tokens) - offset - starts, self.window)
        return pa.record_batch(
            {
                "row": np.full(len(starts), row_id),
                "start": offset + starts,
                "tokens": _matrix_to_binary(
                    padded[starts[:, None] + np.arange(self.window)]
                ),
                "common": _matrix_to_binary(hits[starts].view(np.uint8)),
                "size": size,
                "is_whole": size == len(tokens),
            }
        )


def group_by_passage(
    documents: DataFrame, items: DataFrame, common_seeds: DataFrame, seeds: SpacedSeeds
) -> OverlapGroups:
    """Find overlaps whose seeds are all in ``common_seeds`` and group them by shared passage.

    Both inputs need a unique ``row`` id, ``tokens`` and ``seeds``. Each step emits at most one row
    per window and full mask, so cost scales with the sum of the input sizes, not their product.
    """
    masks = FullMasks(seeds)
    doc_windows, item_windows = (
        _extract_windows(df, common_seeds, masks) for df in (documents, items)
    )
    item_hashes = materialize(_hash_windows(item_windows, masks, of_items=True))
    # Hashes from the same set of windows map to the same items, so collapse them into one passage.
    passages = materialize(
        item_hashes.groupBy("hash").agg(bit_xor("window").alias("passage"))
    )
    doc_matches = _hash_windows(doc_windows, masks, of_items=False).join(
        passages, "hash"
    )
    doc_matches = materialize(doc_matches.select("window", "passage").distinct())
    item_matches = (
        item_hashes.join(passages, "hash").select("window", "passage").distinct()
    )
    item_matches = item_matches.join(
        doc_matches.select("passage").distinct(), "passage"
    )
    item_rows = (
        item_windows.join(item_matches, "window").select("passage", "row").distinct()
    )
    content_hashes = items.select("row", xxhash64("tokens").alias("wording"))
    item_rows = materialize(item_rows.join(content_hashes, "row"))
    group_ids = item_rows.select("passage", "wording").distinct().groupBy("passage")
    group_ids = materialize(group_ids.agg(bit_xor("wording").alias("group_id")))
    doc_groups = (
        doc_matches.join(group_ids, "passage").select("window", "group_id").distinct()
    )
    bounds = F.min("start").alias("first"), F.max("start").alias("last")
    item_groups = join_skewed(item_rows, group_ids, "passage").select(
        "group_id", col("row").alias("item")
    )
    return OverlapGroups(
        materialize(
            doc_windows.join(doc_groups, "window")
            .groupBy("group_id", "row")
            .agg(*bounds)
        ),
        materialize(item_groups.distinct()),
    )


def _extract_windows(
    df: DataFrame, common_seeds: DataFrame, masks: FullMasks
) -> DataFrame:
    hits = join_skewed(
        df.select("row", explode("seeds.seed").alias("seed")), common_seeds, "seed"
    )
    row_hits = hits.groupBy("row").agg(collect_list("seed").alias("common"))
    windows = (
        df.select("row", "tokens")
        .join(row_hits, "row")
        .mapInArrow(masks.windows, WINDOW_DDL)
    )
    return materialize(windows.withColumn("window", xxhash64(*WINDOW_CONTENT)))


def _hash_windows(windows: DataFrame, masks: FullMasks, of_items: bool) -> DataFrame:
    distinct_windows = windows.select("window", *WINDOW_CONTENT).distinct()
    return distinct_windows.mapInArrow(
        partial(masks.hashes, of_items), "window long, hash long"
    )


def _is_known_hash(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    return np.isin(hashes.view(np.int64), known_hashes, kind="sort")


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _binary_to_matrix(rows: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(-1, width)

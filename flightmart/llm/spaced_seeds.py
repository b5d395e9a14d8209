"""Approximate text overlap detection using lossless spaced seeds.

A spaced seed is a hash of the tokens selected by a fixed mask, where zeros mark ignored positions
(Ma, Tromp and Li, 2002). The masks are chosen so that every overlap contains at least one seed hit
(Burkhardt and Kärkkäinen, 2003).
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from flightmart.llm.arrays import MIX_MULTIPLIER_1

# Batch size for hashing and comparing seeds, chosen to keep the working set in the CPU cache.
SEEDS_PER_BATCH = 2**15


class Overlap(NamedTuple):
    """The longest span shared by a document and an item, plus item coverage across all spans."""

    doc_start: int
    item_start: int
    length: int
    substitutions: int
    item_coverage: float


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches. An item too short to meet the
    threshold must match in full. If it is shorter than every mask, its tokens form a single seed.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "110100111",
        "111001011",
        "1110011001",
        "11001100011",
        "110100000111",
    )

    def __post_init__(self):
        placements = [
            {shift + offset for offset in get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"substitutions at {mismatches} would escape every mask"
                )

    @property
    def whole_masks(self) -> dict[int, str]:
        """Exact-match masks for items shorter than every regular mask, keyed by item length."""
        return {length: "1" * length for length in range(1, min(map(len, self.masks)))}

    def verify(self, document: np.ndarray, item: np.ndarray) -> Overlap | None:
        """Compare token hashes at each alignment with a seed hit and return the overlap, if any."""
        min_matches = min(self.window - self.substitutions, len(item))
        kernel = np.ones(self.window, np.int32)
        covered, best = np.zeros(len(item), bool), None
        for shift in self._shifts(document, item):
            lo = max(0, -shift)
            hi = min(len(item), len(document) - shift)
            equal = item[lo:hi] == document[lo + shift : hi + shift]
            in_overlap = (
                np.convolve(np.convolve(equal, kernel) >= min_matches, kernel, "valid")
                > 0
            )
            matched = lo + np.flatnonzero(equal & in_overlap)
            covered[matched] = True
            gaps = np.flatnonzero(np.diff(matched) > self.substitutions + 1) + 1
            span = max(np.split(matched, gaps), key=len)
            if len(span) > (len(best[1]) if best else 0):
                best = shift, span
            if len(span) == len(item):
                break
        if best is None:
            return None
        shift, span = best
        start = int(span[0])
        length = int(span[-1] - span[0]) + 1
        return Overlap(
            start + shift, start, length, length - len(span), float(covered.mean())
        )

    def _shifts(self, document: np.ndarray, item: np.ndarray) -> list[int]:
        """Return the distinct alignment offsets at which an item seed matches a document seed."""
        is_hit = np.zeros(len(item) + len(document), bool)
        whole_mask = self.whole_masks.get(len(item))
        for mask in [whole_mask] if whole_mask else self.masks:
            item_seeds = compute_seeds(item, mask)
            doc_seeds = compute_seeds(document, mask)
            hits = np.flatnonzero(np.isin(doc_seeds, item_seeds, kind="sort"))
            for batch in np.array_split(
                hits, len(hits) * len(item_seeds) // SEEDS_PER_BATCH + 1
            ):
                hit_indices, item_indices = np.nonzero(
                    doc_seeds[batch, None] == item_seeds
                )
                is_hit[batch[hit_indices] - item_indices + len(item)] = True
        return (np.flatnonzero(is_hit) - len(item)).tolist()


def get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def compute_seeds(tokens: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed at every position where the mask fits; 2-D input has one text per column."""
    hashes = np.zeros(
        (max(len(tokens) - len(mask) + 1, 0), *tokens.shape[1:]), np.uint64
    )
    hashes += int(mask, 2)
    for offset in get_mask_offsets(mask):
        hashes ^= tokens[offset : offset + len(hashes)]
        hashes *= MIX_MULTIPLIER_1
    return hashes

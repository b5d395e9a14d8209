"""Detect benchmark contamination in training documents, tolerating word substitutions.

Texts are compared as tokens: lower-cased runs of letters and digits.

Documents are joined to benchmark items on their spaced seeds, and each candidate pair is verified
on the tokens around its seed hits. A size-bounded Bloom filter drops nearly all clean documents
before the shuffle. It has no false negatives, so it never affects the result, whatever the size of
the benchmark. Duplicate texts within a batch are collapsed into one row. Seeds shared by many items
are excluded from the join; ``shared_passages`` finds their overlaps per group instead.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
)

from flightmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    ranges,
    to_binary,
    to_lists,
    to_struct,
)
from flightmart.llm.rows import document_key, exclude_by_keys
from flightmart.llm.shared_passages import group_by_passage
from flightmart.llm.spaced_seeds import (
    SEEDS_PER_BATCH,
    Overlap,
    SpacedSeeds,
    compute_seeds,
)
from flightmart.llm.spelling import Terms
from flightmart.llm.text import Words, map_text_rows
from flightmart.operators.joins import join_skewed, union_all
from flightmart.sources.scratch import materialize

FILTER_BITS_PER_SEED = 128
FILTER_PROBES = 6
MAX_FILTER_BITS = 2**28
# A Bloom filter with all bits set, which accepts every seed.
MATCH_ALL_FILTER = ~np.zeros(1, np.uint64)
# Seeds shared by more items than this are "common" and are excluded from the pairwise join.
MAX_PAIRED_ITEMS = 32
TOKEN_BYTES = 8

KEYS_DDL = "keys array<struct<doc_id long, text_hash long>>"
SEEDED_DDL = (
    f"{KEYS_DDL}, tokens binary, seeds array<struct<seed long, first long, last long>>"
)
OVERLAP_SCHEMA = pa.schema(
    [
        ("row", pa.int64()),
        (
            "keys",
            pa.list_(pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])),
        ),
        ("item_ids", pa.list_(pa.int64())),
        ("doc_start", pa.int64()),
        ("item_start", pa.int64()),
        ("length", pa.int64()),
        ("substitutions", pa.int64()),
        ("item_coverage", pa.float64()),
        ("group_id", pa.int64()),
    ]
)
OVERLAP_DDL = (
    f"row long, {KEYS_DDL}, item_ids array<long>, doc_start long, item_start long,"
    " length long, substitutions long, item_coverage double, group_id long"
)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item.

    ``documents`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``.

    ``doc_start``, ``item_start``, ``length`` and ``substitutions`` describe the longest overlap in
    tokens, with zero-based offsets; ties go to the first. ``item_coverage`` is the fraction of the
    item's tokens matched by any overlap. Null and empty texts never match, duplicate rows count
    once, null ids are preserved, and other columns are ignored. Empty input returns no rows.

    Every pair is listed. If many items share a passage, use ``find_grouped_overlaps``.
    """
    return find_grouped_overlaps(documents, benchmark, seeds, None).drop("group_id")


def find_grouped_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    max_paired_items: int | None = MAX_PAIRED_ITEMS,
) -> DataFrame:
    """Return the matches of ``find_overlaps``, grouped so output grows with documents plus items.

    Overlaps within a passage shared by more than ``max_paired_items`` items get a ``group_id``:
    every document in a group overlaps every item in it. Only pairs involving the group's first
    document or first item are listed, and a pair may appear in several groups. Every other overlap
    has its own row with a null ``group_id``. Edge cases are handled as in ``find_overlaps``.
    """
    search = _OverlapSearch(
        documents, benchmark, seeds or SpacedSeeds(), max_paired_items
    )
    overlaps = search.overlaps(search.suspects, search.item_seeds)
    if search.groups:
        overlaps = overlaps.union(search.group_overlaps())
    return (
        overlaps.withColumn("item_id", explode("item_ids"))
        .select(inline("keys"), "item_id", *Overlap._fields, "group_id")
        .distinct()
        .drop("text_hash")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    max_paired_items: int | None = MAX_PAIRED_ITEMS,
) -> DataFrame:
    """Drop the ``documents`` whose text overlaps a benchmark item, preserving all columns.

    One overlap is enough to drop a document, so the first pass checks one item per seed, and only
    the remaining documents are checked against the other items. Seeds shared by more than
    ``max_paired_items`` items skip the pairwise join, which does not affect the result. Duplicate
    rows are kept or dropped together, and an empty benchmark drops nothing.
    """
    search = _OverlapSearch(
        documents, benchmark, seeds or SpacedSeeds(), max_paired_items
    )
    first_item_per_seed = materialize(
        search.item_seeds.groupBy("seed").agg(F.min("item").alias("item"))
    )
    first_pass_matches = materialize(
        search.overlaps(search.suspects, first_item_per_seed).select("row", "keys")
    )
    unmatched = search.suspects.join(
        first_pass_matches.select("row").distinct(), "row", "left_anti"
    )
    second_pass_matches = search.overlaps(
        unmatched, search.item_seeds.exceptAll(first_item_per_seed)
    )
    keys = first_pass_matches.select("keys").union(second_pass_matches.select("keys"))
    if search.groups:
        group_matches = search.groups.documents.select("row").distinct()
        keys = keys.union(search.suspects.join(group_matches, "row").select("keys"))
    return exclude_by_keys(documents, keys.select(explode("keys")))


class _OverlapSearch:
    """Materialized benchmark seeds (``item_seeds``) and candidate documents (``suspects``).

    Common seeds are excluded from ``item_seeds``. If any exist, their overlaps are in ``groups``.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        seeds: SpacedSeeds,
        max_paired_items: int | None,
    ):
        texts = benchmark.select(col("item_id").alias("doc_id"), "text")
        items = _extract_seeds(
            texts, partial(_find_seed_positions, seeds.masks, seeds.whole_masks, None)
        )
        lengths = items.select(F.length("tokens") / TOKEN_BYTES).toDF("n").distinct()
        short_lengths = lengths.filter(col("n").isin(list(seeds.whole_masks))).collect()
        masks = *seeds.masks, *(
            seeds.whole_masks[length] for (length,) in short_lengths
        )
        item = col("row").alias("item")
        self.item_seeds = materialize(
            items.select(explode("seeds.seed").alias("seed"), item)
        )
        seed_filter = documents.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(self.item_seeds)
        )
        self.suspects = _extract_seeds(
            documents, partial(_find_seed_positions, masks, {}, seed_filter)
        )
        self._seeds = seeds
        self._items = items.select(
            item,
            col("keys.doc_id").alias("item_ids"),
            col("tokens").alias("item_tokens"),
        )
        self.groups = None
        if max_paired_items is not None:
            seed_counts = self.item_seeds.groupBy("seed").count()
            common_seeds = materialize(
                seed_counts.filter(col("count") > max_paired_items).select("seed")
            )
            if not common_seeds.isEmpty():
                self.groups = group_by_passage(
                    self.suspects, items, common_seeds, seeds
                )
                rare_seeds = join_skewed(
                    self.item_seeds, common_seeds, "seed", "left_anti"
                )
                self.item_seeds = materialize(rare_seeds)

    def overlaps(self, candidates: DataFrame, item_seeds: DataFrame) -> DataFrame:
        """Join ``candidates`` to ``item_seeds`` on seed and verify each document-item pair."""
        hits = candidates.select("row", inline("seeds")).join(item_seeds, "seed")
        hit_range = F.min("first").alias("first"), F.max("last").alias("last")
        return self._verified(
            self._with_texts(hits.groupBy("row", "item").agg(*hit_range), candidates)
        )

    def group_overlaps(self) -> DataFrame:
        """Return the overlaps that involve each group's first item or first document."""
        group_documents = self.groups.documents.join(
            self.suspects.select("row", "keys"), "row"
        )
        group_items = self.groups.items.join(
            self._items.select("item", "item_ids"), "item"
        )

        def pair_with_representative(
            members: DataFrame, other_side: DataFrame, ids_col: str
        ) -> DataFrame:
            min_id = F.slice(sort_array(ids_col), 1, 1).alias(ids_col)
            columns = other_side.drop("group_id", ids_col).columns
            representatives = other_side.groupBy("group_id").agg(
                F.min(struct(min_id, *columns)).alias("one")
            )
            representatives = materialize(
                representatives.select("group_id", "one.*").drop(ids_col)
            )
            pairs = self._with_texts(
                join_skewed(members, representatives, "group_id"), self.suspects
            )
            return pairs.withColumn(ids_col, min_id)

        document_pairs = pair_with_representative(
            self.groups.documents, group_items, "item_ids"
        )
        item_pairs = pair_with_representative(
            self.groups.items, group_documents, "keys"
        )
        return self._verified(union_all([document_pairs, item_pairs]))

    def _with_texts(self, pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join in the item and the document's tokens around the ``first`` and ``last`` hits.

        An overlap extends at most the item's length beyond its hits. Slicing to that window avoids
        comparing the whole of a long document with every item it quotes.
        """
        pairs = join_skewed(materialize(pairs), self._items, "item")
        item_length = (F.length("item_tokens") / TOKEN_BYTES).cast("long")
        first, last = col("first"), col("last")
        slice_bounds = {
            "start": greatest(first - item_length, lit(0)),
            "stop": last + item_length,
        }
        start, stop = ((col(name) * TOKEN_BYTES).cast("int") for name in slice_bounds)
        return (
            pairs.join(candidates.drop("seeds"), "row")
            .withColumns(slice_bounds)
            .withColumn("tokens", substring("tokens", start + 1, stop - start))
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        return pairs.mapInArrow(partial(_verify_pairs, self._seeds), OVERLAP_DDL)


def _extract_seeds(texts: DataFrame, places: Callable) -> DataFrame:
    """Materialize one row per text for which ``places`` finds at least one seed.

    Each has a ``row`` id, the ``keys`` of the text's duplicates in the batch, its ``tokens``, and
    its distinct ``seeds`` with the token offsets of their ``first`` and ``last`` occurrences.
    """
    keyed = texts.select(document_key().alias("key"), "text")
    with_seeds = map_text_rows(
        keyed, partial(_extract_seed_batches, places), SEEDED_DDL
    )
    return materialize(with_seeds.withColumn("row", monotonically_increasing_id()))


def _extract_seed_batches(
    places: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["text"].dictionary_encode()
        text_codes = encoded.indices.to_numpy()
        keys = batch["key"].take(np.argsort(text_codes))
        tokens, bounds = hash_tokens(encoded.dictionary)
        seed_positions = places(tokens, bounds)
        text_indices, n_seeds = np.unique(
            seed_positions.pop("text"), return_counts=True
        )
        yield pa.record_batch(
            {
                "keys": to_lists(keys, lengths_to_bounds(np.bincount(text_codes))).take(
                    text_indices
                ),
                "tokens": to_binary(tokens, bounds).take(text_indices),
                "seeds": to_lists(
                    to_struct(**seed_positions), lengths_to_bounds(n_seeds)
                ),
            }
        )


def _find_seed_positions(
    masks: Sequence[str],
    whole_masks: Mapping[int, str],
    seed_filter: Broadcast | None,
    tokens: np.ndarray,
    bounds: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return the ``first`` and ``last`` offset per ``text`` of each ``seed`` passing the filter.

    Results are sorted by ``text``. Each of ``whole_masks`` applies only to texts of its length.
    """
    hit_chunks = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(tokens), SEEDS_PER_BATCH):
        for mask in (*masks, *whole_masks.values()):
            hashes = compute_seeds(
                tokens[offset : offset + SEEDS_PER_BATCH + len(mask) - 1], mask
            )
            hits = _find_bloom_hits(
                hashes, seed_filter.value if seed_filter else MATCH_ALL_FILTER
            )
            text_indices = np.searchsorted(bounds, offset + hits, "right") - 1
            within_text = offset + hits + len(mask) <= bounds[text_indices + 1]
            if len(mask) in whole_masks:
                within_text &= bounds[text_indices + 1] - bounds[text_indices] == len(
                    mask
                )
            columns = [
                text_indices,
                hashes[hits].view(np.int64),
                offset + hits - bounds[text_indices],
            ]
            hit_chunks.append(np.stack(columns)[:, within_text])
    places = pa.table(list(np.concatenate(hit_chunks, axis=1)), ["text", "seed", "at"])
    hit_ranges = places.group_by(["text", "seed"], False).aggregate(
        [("at", "min"), ("at", "max")]
    )
    hit_ranges = hit_ranges.rename_columns(
        {"at_min": "first", "at_max": "last"}
    ).sort_by("text")
    return {name: hit_ranges[name].to_numpy() for name in hit_ranges.column_names}


def _verify_pairs(
    seeds: SpacedSeeds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pair in batch.to_pylist():
            doc_tokens, item_tokens = (
                np.frombuffer(pair[c], np.uint64) for c in ("tokens", "item_tokens")
            )
            if overlap := seeds.verify(doc_tokens, item_tokens):
                doc_overlap = overlap._replace(
                    doc_start=pair["start"] + overlap.doc_start
                )
                rows.append(pair | doc_overlap._asdict())
        yield pa.RecordBatch.from_pylist(rows, OVERLAP_SCHEMA)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit token hashes of ``texts`` as a ragged array of (values, bounds)."""
    words = Words.of(texts)
    terms = Terms(words.distinct, with_digits=True)
    n_terms = np.diff(terms.bounds)[words.codes]
    hashes = terms.hashes()[ranges(terms.bounds[words.codes], n_terms)]
    return hashes, lengths_to_bounds(n_terms)[words.bounds]


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the ``seed`` column, as an array of 64-bit words."""
    n_bits = min(FILTER_BITS_PER_SEED * max(item_seeds.count(), 1), MAX_FILTER_BITS)
    n_words = 2 ** (n_bits // 64 - 1).bit_length()

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(n_words, np.uint64)
        for batch in batches:
            hashes = batch["seed"].to_numpy().view(np.uint64)
            for _ in range(FILTER_PROBES):
                np.bitwise_or.at(words, *_locate_bloom_bits(hashes, n_words))
                hashes = hashes * GOLDEN_GAMMA
        nonzero_indices = np.flatnonzero(words)
        yield pa.record_batch(
            {"word": nonzero_indices, "bits": words[nonzero_indices].view(np.int64)}
        )

    nonzero_words = item_seeds.select("seed").mapInArrow(
        set_bits, "word long, bits long"
    )
    nonzero_words = (
        nonzero_words.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return words


def _find_bloom_hits(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that the Bloom filter might contain."""
    indices = np.arange(len(hashes))
    for _ in range(FILTER_PROBES):
        word_indices, bitmasks = _locate_bloom_bits(hashes, len(words))
        hits = np.flatnonzero(words[word_indices] & bitmasks != 0)
        indices = indices[hits]
        hashes = hashes[hits] * GOLDEN_GAMMA
    return indices


def _locate_bloom_bits(
    hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map the high bits of each hash to a word index and bitmask in the Bloom filter."""
    bit_indices = hashes >> (64 - (64 * n_words - 1).bit_length())
    return (bit_indices >> 6).view(np.int64), np.uint64(1) << (bit_indices & 63)

"""Jobs that run the corpus operators on a directory of tables with production settings.

The directory contains ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Jobs
that train on the documents exclude one fold from training and flag it as ``held_out``, so their
output can be used to evaluate generalisation.
"""

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
)

from flightmart.llm.conversations import repair_conversations
from flightmart.llm.decontamination import find_grouped_overlaps
from flightmart.llm.filter_audit import (
    QUALITY_FILTERS,
    audit_filters,
    flag_quality_failures,
)
from flightmart.llm.language import fit_language_identifier
from flightmart.llm.lattice import Vocabulary
from flightmart.llm.licenses import scan_licenses
from flightmart.llm.likelihood import fit_likelihood
from flightmart.llm.neighbours import build_index
from flightmart.llm.packing import Packing, pack_along_curve
from flightmart.llm.pii import PATTERNS, fit_pii_tagger
from flightmart.llm.pii_examples import generate_synthetic_examples
from flightmart.llm.simhash import near_duplicate_groups
from flightmart.llm.top_k import build_lists
from flightmart.llm.toxicity import fit_toxicity
from flightmart.llm.warc import list_archives, read_archives, write_archives
from flightmart.sources.scratch import new_scratch_path

# File names within the directory set by the TOKENIZER_DIR environment variable.
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOXICITY_THRESHOLD = 0.5
# License names whose exact matches are counted separately.
PLAIN_LICENSE_NAMES = ("mit license", "apache license", "general public license")


def table_path(source: str, table: str) -> str:
    return f"{str(source).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source, table))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (F.crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def score_likelihood(
    spark: SparkSession, source: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Compute each document's subword (``score``) and word (``base_score``) log10 probability.

    ``train_tokens`` is the number of words and end markers in the training texts.
    """
    documents = read_table(spark, source, "documents")
    held_out = in_fold(7, 2)
    vocabulary = Vocabulary.read(vocabulary_file or _tokenizer_path(SUBWORD_VOCABULARY))
    model = fit_likelihood(documents.filter(~held_out), vocabulary)
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def pack(documents: DataFrame, tokenizer_file: str | None = None) -> Packing:
    """Pack ``documents`` with the production tokenizer, end-of-document id and sequence length."""
    tokenizer_file = tokenizer_file or _tokenizer_path(PACKING_TOKENIZER)
    return pack_along_curve(documents, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_LENGTH)


def pack_documents(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences.

    ``ids_crc32`` is the checksum of a chunk's token ids, encoded as little-endian 32-bit integers.
    """
    packing = pack(read_table(spark, source, "documents"), tokenizer_file)
    id_type = packing.id_type

    @arrow_udf("long")
    def checksum(chunks: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids.as_buffer(), id_type).astype("<u4") for ids in chunks
        )
        return pa.array(list(map(crc32, uint32_ids)), pa.int64())

    return packing.pieces.select(
        "doc_id",
        "start",
        "length",
        checksum("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def find_benchmark_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find documents that contain a benchmark passage, with the matching item and offsets.

    If many items share a passage, every document and item with the same ``group_id`` overlap.
    """
    return find_grouped_overlaps(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def find_neighbours(
    spark: SparkSession, source: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``every``."""
    embeddings = read_table(spark, source, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % every == 0), k
    )


def find_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license ``labels`` and their ``spans`` as label:start:end:edits.

    The baseline columns cover only exact matches of ``PLAIN_LICENSE_NAMES``: the match count, the
    word offsets of the first and last matches, and their labels.
    """
    base_matches = F.filter(
        "matches", lambda m: m["phrase"].isin(*PLAIN_LICENSE_NAMES) & (m["edits"] == 0)
    )
    scanned = scan_licenses(read_table(spark, source, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        _listed(col("matches"), "label", "start", "end", "edits").alias("spans"),
    )


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, with its probability and whether the runner-up is close."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(4, 2)
    identifier = fit_language_identifier(documents.filter(~held_out))
    return documents.select("doc_id", identifier.predict("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.runner_up",
        "found.ambiguous",
    )


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's toxicity probability; ``predicted`` is 1 if it is at least 0.5."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    score = model.score("text").alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    documents = read_table(spark, source, "documents")
    groups = near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def find_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII ``spans`` as kind:start:end, ordered by kind and then start.

    The counts and ``base_sha256``, a digest of spans in the same format, cover only pattern matches.
    """
    tagger = fit_pii_tagger(generate_synthetic_examples(spark))
    documents = read_table(spark, source, "documents")
    tagged = documents.select("doc_id", tagger.spans("text").alias("all"))

    def add_sort_key(span: Column) -> Column:
        kind_rank = array_position(
            array_append(lit(list(PATTERNS)), span["kind"]), span["kind"]
        )
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "by_pattern")
        )
        return F.struct(kind_rank.alias("place"), *fields)

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    tagged = tagged.withColumn("all", sort_array(transform("all", add_sort_key)))
    return tagged.withColumn(
        "base", F.filter("all", lambda span: span["by_pattern"])
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(_listed(col("base"), "kind", "start", "end"), 256).alias("base_sha256"),
        _listed(col("all"), "kind", "start", "end").alias("spans"),
    )


def archive_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory ``target`` and read back record metadata.

    ``target`` defaults to a new scratch directory. Raises if any record is corrupt.
    """
    archives = write_archives(
        read_table(spark, source, "pages"), target or new_scratch_path(spark)
    )
    headers = col("headers")
    return read_archives(archives, with_payloads=False, strict=True).select(
        headers["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def unpack_archives(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Read every record, with headers and payload, from the WARC files in directory ``source``.

    Corrupt data produces a row with its location and ``problem``, or raises if ``strict`` is set.
    """
    return read_archives(list_archives(spark, source), strict=strict)


def mend_conversations(
    spark: SparkSession, source: str, report: bool = False
) -> DataFrame:
    """Return each conversation's turns after minimum-cost edits make user and assistant alternate.

    If ``report`` is set, return each conversation's violations and edits instead.
    """
    repair = repair_conversations(read_table(spark, source, "conversations"))
    return repair.report() if report else repair.turns()


def find_top_scores(
    spark: SparkSession, source: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Find the exact top ``k`` matches for each embedding whose id is divisible by ``every``.

    The score is the inner product after quantizing components to units of 1/1024, rounding down.
    """
    embeddings = read_table(spark, source, "embeddings")
    return build_lists(embeddings).top_k(
        embeddings.filter(col("vec_id") % every == 0), k
    )


def audit_quality_filters(spark: SparkSession, source: str) -> DataFrame:
    """Count the documents removed at each step of every order of the quality filters, per source.

    The five filters drop texts that are short (A), are repetitive (B), have too many capitals (C),
    contain symbols (D) or are duplicates (E). ``good_lost`` and ``toxic_lost`` count the removed
    documents labelled ``quality`` and ``toxic`` respectively.
    """
    label_flags = (F.max(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    labels = read_table(spark, source, "labels").groupBy("doc_id").agg(*label_flags)
    flagged = flag_quality_failures(read_table(spark, source, "documents"), "source")
    return audit_filters(
        flagged.join(labels, "doc_id", "left"),
        {letter: col(name) for letter, name in QUALITY_FILTERS.items()},
        coalesce(col("source").cast("string"), lit("")),
        {"good_lost": col("quality"), "toxic_lost": col("toxic")},
    )


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string of colon-separated ``fields``."""
    formatted = transform(
        structs, lambda struct: concat_ws(":", *map(struct.getField, fields))
    )
    return array_join(formatted, ",")

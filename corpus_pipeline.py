"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the document schema. Every stage supports empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE OUTPUT

With ``--stages FOLDER``, each stage's output is checkpointed so an interrupted run can resume.
"""

import argparse
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from flightmart.llm import jobs
from flightmart.llm.decontamination import drop_contaminated
from flightmart.llm.pii import fit_pii_tagger
from flightmart.llm.pii_examples import generate_synthetic_examples
from flightmart.llm.simhash import drop_near_duplicates
from flightmart.llm.toxicity import fit_toxicity
from flightmart.session import build_session
from flightmart.sources.files import Folder, listing_hash
from flightmart.sources.scratch import materialize_result, release, transient

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Rows with null text are kept. Duplicate rows are either all kept or all dropped.
    """
    documents, labels = (
        jobs.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(documents, labels).drop_toxic(docs, jobs.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per cluster.

    Documents with no words form a single cluster.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark table in ``sf_dir``.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``, preserving all rows and nulls."""
    masked_text = fit_pii_tagger(generate_synthetic_examples(spark)).masked("text")
    updates = {"text": masked_text}
    if "n_chars" in docs.columns:
        length = when(masked_text != col("text"), F.length(masked_text))
        updates["n_chars"] = coalesce(
            length.cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into training sequence segments; see ``Packing``.

    Null or empty text yields only the end token. Long documents span multiple sequences, and
    duplicate rows are packed once per occurrence.
    """
    return jobs.pack(docs).pieces


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output.

    A stage's intermediate tables and materialized input are released when it finishes, so the
    shared scratch directory holds only the data needed by the current stage.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        release(stage_input)
    return docs


def run_or_resume(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``target`` and skip completed stages.

    The checkpoint directory is named by a hash of the input file listing, so changed inputs start a
    new run; changed settings require a new target. A ``<stage>.done`` marker, written last, points
    to the stage's output. Partial output from an interrupted stage is never read or cleaned up.
    """
    input_hash = listing_hash(
        spark, (jobs.table_path(source, table) for table in INPUT_TABLES)
    )
    checkpoints = Folder(spark, f"{target}/{input_hash % 2**64:016x}")
    latest_path = jobs.table_path(source, "documents")
    for name, stage in STAGES:
        if not checkpoints.exists(f"{name}.done"):
            attempt_dir = f"{name}-{uuid4().hex}"
            with transient():
                stage_output = stage(spark, spark.read.parquet(latest_path), source)
                stage_output.write.parquet(f"{checkpoints.address}/{attempt_dir}")
            checkpoints.create(f"{name}.done", attempt_dir.encode())
        latest_path = f"{checkpoints.address}/{checkpoints.read_text(f'{name}.done')}"
    return spark.read.parquet(latest_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--stages", help="a folder to keep the stages' results in and resume from"
    )
    options = parser.parse_args()
    job = partial(run_or_resume, target=options.stages) if options.stages else run
    job(build_session(), options.source).write.parquet(options.output)

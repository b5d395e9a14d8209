"""Tests that file-writing operators are idempotent when tasks fail midway and are retried."""

from collections.abc import Iterator
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flightmart.llm import jobs
from flightmart.llm.decontamination import find_overlaps
from flightmart.llm.simhash import near_duplicate_groups
from flightmart.llm.warc import read_archives, write_archives
from flightmart.sources.scratch import new_scratch_path
from tests.compare import collect_row_counts
from tests.llm.corpus import documents, make_df, generate_text

TEXTS = [generate_text(Random(i % 40), 60) for i in range(60)]


def inject_first_attempt_failure(rows: DataFrame, marker_file: Path) -> DataFrame:
    """Return the same rows, but fail each task's first attempt halfway through its first batch."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                marker_file.touch()
                raise OSError("failure made up for the test")
            yield batch[len(batch) // 2 :]

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def packed(docs: DataFrame) -> DataFrame:
    return jobs.pack(docs).pieces


def decontaminated(docs: DataFrame) -> DataFrame:
    benchmark_df = make_df(
        docs.sparkSession, [(1, TEXTS[0])], "item_id long, text string"
    )
    return find_overlaps(docs, benchmark_df)


def archived(docs: DataFrame) -> DataFrame:
    pages_df = docs.selectExpr("doc_id AS page_id", "NULL AS url", "text AS html")
    records_df = read_archives(
        write_archives(pages_df, new_scratch_path(docs.sparkSession)), strict=True
    )
    return records_df.selectExpr(
        "headers['page-id'] AS page_id", "record_type", "payload"
    )


@pytest.mark.parametrize(
    "operator", [packed, decontaminated, near_duplicate_groups, archived]
)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, tmp_path, operator):
    docs = documents(spark, enumerate(TEXTS))
    marker_file = tmp_path / "failed"
    expected = collect_row_counts(operator(docs))
    assert (
        collect_row_counts(operator(inject_first_attempt_failure(docs, marker_file)))
        == expected
    )
    assert expected and marker_file.exists()

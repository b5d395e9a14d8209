"""Tests that joins on document and page keys return the same rows without broadcasting."""

import pytest

from flightmart.llm import jobs
from flightmart.llm.rows import document_key, filter_by_keys, exclude_by_keys
from tests.compare import assert_matches_sql, collect_row_counts
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="module")
def shuffling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_filters_and_excludes_edge_case_documents_by_key(shuffling):
    docs = documents(shuffling, make_edge_case_rows())
    predicate = "doc_id IS NULL OR doc_id % 2 = 0"
    keys_df = docs.filter(predicate).select(document_key())
    assert collect_row_counts(filter_by_keys(docs, keys_df)) == collect_row_counts(
        docs.filter(predicate)
    )
    assert collect_row_counts(exclude_by_keys(docs, keys_df)) == collect_row_counts(
        docs.filter(f"NOT ({predicate})")
    )


def test_archive_pages_matches_sql_without_broadcast(shuffling, tiny_sample):
    assert_matches_sql(
        jobs.archive_pages(shuffling, tiny_sample), jobs.archive_pages, tiny_sample
    )

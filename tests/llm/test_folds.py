"""Tests that jobs select the held-out fold by CRC-32 of doc_id and exclude it from training."""

from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightmart.llm import jobs
from tests.tables import read_rows

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize(
    ("job", "n_folds", "fold", "spoilt"),
    [
        (jobs.score_likelihood, 7, 2, {"text": "made up for the test"}),
        (jobs.identify_languages, 4, 2, {"lang": "xx"}),
        (jobs.score_toxicity, 5, 0, {"toxic": 1}),
    ],
)
def test_corrupting_held_out_rows_does_not_change_training_scores(
    spark, sample, tmp_path, job, n_folds, fold, spoilt
):
    def is_held_out(doc_id: int) -> bool:
        return crc32(str(doc_id).encode()) % n_folds == fold

    for table in ("documents", "labels"):
        rows = read_rows(sample, table)
        overrides = {name: value for name, value in spoilt.items() if name in rows[0]}
        rows = [row | overrides if is_held_out(row["doc_id"]) else row for row in rows]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")

    scores = []
    for input_dir in (sample, str(tmp_path)):
        rows = job(spark, input_dir).collect()
        assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
        scores.append({row.doc_id: row.score for row in rows if not row.held_out})
    assert scores[1] == pytest.approx(scores[0], rel=1e-5)

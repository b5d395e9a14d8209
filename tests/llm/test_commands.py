"""CLI tests for the corpus jobs. All pages are synthetic."""

import pytest

from flightmart.llm.__main__ import JOBS, main
from tests.llm.corpus import make_df


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS])
def test_help_lists_job_options(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--source" in capsys.readouterr().out


def test_archive_round_trip_preserves_payloads(spark, tmp_path, target):
    pages = [(1, "https://example.test/a", "<p>één</p>"), (2, None, None)]
    pages_df = make_df(spark, pages, "page_id long, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    main(["archive_pages", "--source", str(tmp_path), "--target", target])
    main(
        [
            "unpack_archives",
            "--source",
            target,
            "--strict",
            "--output",
            f"{tmp_path}/records",
        ]
    )
    records = spark.read.parquet(f"{tmp_path}/records").collect()
    payloads = {
        record.headers["page-id"]: record.payload.decode() for record in records
    }
    assert payloads == {"1": "<p>één</p>", "2": ""}

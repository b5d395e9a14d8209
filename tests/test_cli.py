import pytest

from flightmart import cli
from flightmart.jobs import discover_jobs
from tests.tables import make_booking, make_flight, write_source


def test_every_job_has_subcommand_requiring_only_source():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in discover_jobs())
    for name in discover_jobs():
        assert parser.parse_args([name, "--source", "folder"]).job == name
    with pytest.raises(SystemExit):
        parser.parse_args(["reports.refunds"])


def test_option_types_match_job_parameters():
    command = "reports.client_cumulative --source folder --clients 4 5 --pax-over 2"
    options = cli.build_parser().parse_args(command.split())
    assert (options.clients, options.pax_over, options.female_over) == ([4, 5], 2, 5)


def test_load_then_report(spark, tmp_path, target):
    source = write_source(
        tmp_path, flights=[make_flight(1, cancelled=1)], bookings=[make_booking(1)]
    )
    output = str(tmp_path / "result")
    cli.main(["etl.load_warehouse", "--source", source, "--target", target])
    cli.main(
        [
            "reports.cancelled_count",
            "--source",
            target,
            "--payment-id=1",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).first().n_bookings == 1

from datetime import date, datetime, timedelta

import pytest

from kerbside import cli, jobs
from kerbside.functions.orders import ServiceLevels
from tests.support.compare import assert_matches_sql


def parse_cli_args(*args: str):
    return cli.build_parser().parse_args([*args, "--data-dir", "tables"])


def test_options_are_parsed_to_job_parameter_types():
    options = parse_cli_args(
        "rider_attendance_board", "--first-day", "2025-03-10", "--margin", "600"
    )
    assert (options.first_day, options.last_day, options.margin) == (
        date(2025, 3, 10),
        None,
        timedelta(minutes=10),
    )
    assert parse_cli_args(
        "clean_order_board", "--excluded-chains", "1", "2"
    ).excluded_chains == [1, 2]
    assert parse_cli_args("area_lead_scorecard", "--targets", '{"FT": 6}').targets == {
        "FT": 6
    }
    assert parse_cli_args(
        "sla_rollup", "--default-slas", "10,30"
    ).default_slas == ServiceLevels(10, 30)
    assert parse_cli_args(
        "slot_board", "--now", "2025-03-17T19:30+05:30"
    ).now == datetime(2025, 3, 17, 14)
    assert parse_cli_args("refresh_all_boards", "--cycles", "none").cycles is None
    assert parse_cli_args("stream_order_upsert", "--live").live
    index = parse_cli_args(
        "refresh_all_boards", "--index", 'https://search.invalid {"X-Team": "ops"}'
    ).index
    assert (index.url, index.headers) == ("https://search.invalid", {"X-Team": "ops"})


def test_invalid_option_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        parse_cli_args("slot_board", "--now", "yesterday")
    assert "--now" in capsys.readouterr().err


@pytest.mark.parametrize("job", jobs.JOBS, ids=lambda job: job.__name__)
def test_help_shows_job_docstring(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__, "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_writes_result_to_output_dir(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "funnel")
    cli.main(["order_funnel", "--data-dir", sample_dir, "--output-dir", output_dir])
    assert_matches_sql(spark.read.parquet(output_dir), sample_dir, "order_funnel")

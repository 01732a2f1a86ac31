"""Test the command-line interface."""

from datetime import timedelta

import pytest

from opsflow.cli import build_parser, main
from opsflow.session import overridden
from tests.building import at
from tests.comparing import collect_rows


def test_options_are_parsed_by_parameter_type():
    command = "slo_burn_rate --data-dir d --as-of 2026-01-01T01:00+01:00 --span 600 --budget 0.01"
    options = build_parser().parse_args(command.split())
    assert (options.as_of, options.span) == (at("2026-01-01"), timedelta(minutes=10))
    assert options.budget == 0.01


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {"budget_crossings", "track_threats"} <= set(capsys.readouterr().out.split())


def test_job_runs_and_saves_result(spark, odd_dir, tmp_path):
    with overridden(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "latest_claims",
                "--data-dir",
                odd_dir,
                "--k",
                "2",
                "--save",
                f"{tmp_path}/out",
            ]
        )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out"), "position") == [
        (1,),
        (2,),
    ]

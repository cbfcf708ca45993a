"""Tests for the command-line interface."""

import pytest

from signupsieve import Store
from signupsieve.cli import build_parser, run
from signupsieve.jobs import JOBS
from tests.support import assert_matches_reference
from tests.tables import at


def parse_cli_args(*args):
    return build_parser().parse_args(list(map(str, args)))


def test_every_job_has_a_subcommand_with_help(capsys):
    for job_name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parse_cli_args(job_name, "--help")
        assert "--source" in capsys.readouterr().out


def test_query_result_is_published_under_job_name(spark, small_data, tmp_path):
    run(
        spark,
        parse_cli_args("active_users", "--source", small_data, "--output", tmp_path),
    )
    assert_matches_reference(
        Store(spark, tmp_path).read("active_users"), small_data, "active_users"
    )


def test_publishing_job_writes_to_output_directory(spark, small_data, tmp_path):
    run(
        spark,
        parse_cli_args(
            "source_validation", "--source", small_data, "--output", tmp_path
        ),
    )
    assert "report" in Store(spark, tmp_path).names()
